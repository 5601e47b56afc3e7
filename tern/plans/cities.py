"""Matching of city names that lists spell differently."""

from __future__ import annotations

import re
import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LISTS = ("census", "temperature", "port", "airport")


def city_key(name: Column | str) -> Column:
    """A name without accents, case and punctuation: 'Coeur d’Alène ' and 'COEUR D ALENE' give 'coeur d alene'.

    Letters and numbers of all scripts stay; everything between them is one space.
    Spark has no function that takes characters apart, so this one runs in Python on whole columns.
    """

    def plain(text: str) -> str:
        letters = "".join(c for c in unicodedata.normalize("NFKD", text) if unicodedata.category(c)[0] != "M").lower()
        return re.sub(" +", " ", "".join(c if unicodedata.category(c)[0] in "LN" else " " for c in letters)).strip()

    def keys(names: pd.Series) -> pd.Series:
        return names.map(plain, na_action="ignore")

    return F.pandas_udf(keys, "string")(name)


def city_name_crosswalk(census: DataFrame, temperatures: DataFrame, updates: DataFrame, ports: DataFrame, airports: DataFrame) -> DataFrame:
    """One row for each US city with the rows that each list has for it and its commonest spelling.

    Rows are counted by spelling first, so each spelling is normalised once.
    """

    def named(df: DataFrame, name: str, source: str, where: Column = F.lit(True)) -> DataFrame:
        return df.where(where & F.col(name).isNotNull()).select(F.col(name).alias("name"), F.lit(source).alias("source"))

    american = F.col("country") == "United States"
    names = reduce(DataFrame.unionByName, [
        named(census, "city", "census"), named(temperatures, "city", "temperature", american), named(updates, "city", "temperature", american),
        named(ports, "us_city", "port"), named(airports, "municipality", "airport", F.col("iso_country") == "US"),
    ])
    counts = [F.count_if(F.col("source") == source).alias(f"{source}_rows") for source in _LISTS]
    spellings = names.groupBy("name").agg(*counts, F.count("*").alias("rows"))
    keyed = spellings.withColumn("city_key", city_key("name")).where("city_key != ''")
    # The largest count wins, then the smallest name.
    commonest = F.min(F.struct(-F.col("rows"), F.col("name"))).getField("name")
    return keyed.groupBy("city_key").agg(
        commonest.alias("city"), F.count("*").alias("spellings"), *[F.sum(f"{source}_rows").alias(f"{source}_rows") for source in _LISTS]
    )
