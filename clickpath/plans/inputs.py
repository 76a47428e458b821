"""The three raw feeds and the late event batch, read from one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpath.sources.feeds import read_table


def web_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "web_events")


def web_events_late(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "web_events_late")


def ad_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ad_impressions")


def conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "conversions")
