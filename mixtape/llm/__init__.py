"""Preparing text and vector collections for language-model training, as Spark jobs.

Each module holds one operation on DataFrames; ``queries`` applies them to a
folder of landed tables.
"""

from mixtape.session import ship_by_value

ship_by_value(__name__)
