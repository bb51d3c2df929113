"""reelhouse: a Spark-native film-catalogue warehouse.

Raw catalogue dumps are landed as bronze tables, cleaned into a typed silver
layer, modelled as a gold star schema, audited, and questioned with
statistical queries. Every step is a DataFrame transformation that Spark
plans and runs; nothing collects data to the driver.
"""

from reelhouse.config import FilmConfig

__all__ = ["FilmConfig"]
