"""Message parsing against a plain-Python statement of the rule, on generated values."""

import random

from pyspark.sql import Row

from rentgrid.operators import messages

ASCII_DIGITS = set("0123456789")


def expected(value):
    """(reason, parsed) by the rule: split on every comma, at least three fields,
    third field an optional sign then ASCII digits within the 32-bit range."""
    if value is None:
        return "missing_value", None
    fields = value.split(",")
    if len(fields) < 3:
        return "too_few_fields", None
    text = fields[2]
    digits = text[1:] if text[:1] in ("+", "-") else text
    if not digits or any(ch not in ASCII_DIGITS for ch in digits):
        return "bad_price", None
    number = int(text)
    if not -2**31 <= number < 2**31:
        return "bad_price", None
    return None, (fields[0], fields[1], number)


def _values(n, seed=3):
    # Made-up offer values mixing valid and malformed forms.
    rng = random.Random(seed)
    pieces = ["t", "Q1", "", " ", "+", "-", "0", "007", "12", "2147483647", "2147483648", "-2147483648",
              "-2147483649", "5.0", "n/a", "٥٠", "５", " 9", "9 ", ";", "a,b"]
    out = [None, "", ",", ",,", ",,1"]
    for _ in range(n):
        k = rng.randint(1, 5)
        out.append(",".join(rng.choice(pieces) + rng.choice(["", rng.choice(pieces)]) for _ in range(k)))
    return out


def test_parse_and_quarantine_follow_the_rule(spark):
    values = _values(400)
    records = spark.createDataFrame(
        [Row(partition=0, offset=i, timestamp=None, value=None if v is None else bytearray(v.encode("utf-8")))
         for i, v in enumerate(values)], "partition int, offset bigint, timestamp timestamp, value binary")
    parsed = {r.offset: (r.tag, r.neighborhood_id, r.price) for r in messages.parse_messages(records).collect()}
    rejected = {r.offset: r.reason for r in messages.quarantine_messages(records).collect()}
    assert not set(parsed) & set(rejected)
    for i, v in enumerate(values):
        reason, fields = expected(v)
        if reason is None:
            assert parsed.get(i) == fields, v
        else:
            assert rejected.get(i) == reason, v
