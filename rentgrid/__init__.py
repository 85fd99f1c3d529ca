"""rentgrid: a rental-housing data flow on Spark.

Consolidates scraped listing snapshots with neighborhood income and police
incident figures, reports market indicators, trains a room-count classifier
and scores a stream of rent offers. See ``rentgrid.plans`` for the jobs and
``python -m rentgrid`` for the stages.
"""
