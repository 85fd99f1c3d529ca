import hashlib
import random

from rentgrid.llm.prefix_trie import end_digests, prefix_tree

TURNS = "conv_id long, turn long, role string, text string, node string"


def brute_force(conversations):
    """{sequence: figures} by looking at every prefix of every conversation."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    below = {node: [other for other in members if other[:len(node)] == node] for node in members}
    children = {node: sum(len(other) == len(node) + 1 for other in below[node]) for node in members}
    return sorted((min(ids), len(node), len(ids), children[node], sum(children[other] == 0 for other in below[node]),
                   sum((len(members[other]) - 1) * len(other[-1][1]) for other in below[node] if other),
                   sorted(c for c in ids if len(conversations[c]) == len(node))) for node, ids in members.items())


def found(spark, nodes, ends):
    lists = {}
    for row in ends.orderBy("node", "block").collect():
        lists.setdefault(bytes(row.node), []).extend(row.conv_ids)
    rows = nodes.collect()
    digests = {bytes(r.node): r.ends_sha256 for r in end_digests(ends).collect()}
    assert digests == {n: hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest() for n, ids in lists.items()}
    depth = {bytes(r.node): r.depth for r in rows}
    assert all(r.parent is None if r.depth == 0 else depth[bytes(r.parent)] == r.depth - 1 for r in rows)
    return sorted((r.conv_id, r.depth, r.n_convs, r.n_children, r.n_leaves, r.saved_chars, lists.get(bytes(r.node), [])) for r in rows)


def test_same_tree_as_looking_at_every_prefix(spark):
    # Chat turns made up for the test: few different ones, so that conversations share prefixes.
    rng = random.Random(3)
    conversations = {c: [(rng.choice(["user", "bot", ""]), rng.choice(["", "hi", "é 漢字"])) for _ in range(rng.choice([0, 1, 2, 3, 5]))]
                     for c in rng.sample(range(20_000), 300)}
    conversations[7] = [("user", "hi")] * 40
    rows = [(c, turn or None, role or None, text or None, "x") for c, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations] * 2, "conv_id long")
    assert found(spark, *prefix_tree(spark.createDataFrame(rows, TURNS), ids)) == brute_force(conversations)


def test_empty_table_and_rows_without_conversation(spark):
    for rows in ([], [(None, 1, "user", "hi", "x")]):
        nodes, ends = prefix_tree(spark.createDataFrame(rows, TURNS))
        assert nodes.count() == ends.count() == end_digests(ends).count() == 0
