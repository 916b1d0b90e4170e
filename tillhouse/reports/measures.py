"""Aggregate expressions shared by most reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.money import money_sum


def sale_count() -> Column:
    return F.count("*").alias("sale_count")


def revenue() -> Column:
    return money_sum("total").alias("revenue")
