"""JDBC helpers that can be checked without a database."""

from tradelake.schemas import DAILY_REPORT, QUOTES, TRADES
from tradelake.sources.jdbc import _ddl


def test_custom_schema_text_parses_back_to_the_declared_schema(spark):
    for schema in (TRADES, QUOTES, DAILY_REPORT):
        parsed = spark.createDataFrame([], _ddl(schema)).schema
        assert [(f.name, f.dataType) for f in parsed] == [(f.name, f.dataType) for f in schema]
