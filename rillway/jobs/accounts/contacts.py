"""Merge contact lists by name."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from rillway.functions.aggregates import string_agg
from rillway.operators.joins import co_group
from rillway.operators.metrics import Outcome, observed
from rillway.sources.formats import read_csv, write_csv
from rillway.sources.text import read_lines

_QUOTED_TSV_OPTIONS = {"sep": "\t", "header": "false", "escape": "\\"}


def merge_contacts(
    spark: SparkSession, emails: str, phones: str, addresses: str, output: str
) -> Outcome:
    """Merge three lists of ``name<TAB>value`` lines into one quoted, tab-separated record per name.

    Each record contains all email addresses and phone numbers for the name, and its first postal address in
    code-point order. The metrics count the names missing each of these three fields.
    """
    contact_dfs = {
        contact_type: read_lines(spark, path_pattern)
        .filter("contains(line, '\\t')")
        .selectExpr(
            "split(line, '\\t', 2)[0] AS name", "split(line, '\\t', 2)[1] AS value"
        )
        for contact_type, path_pattern in {
            "email": emails,
            "phone": phones,
            "address": addresses,
        }.items()
    }
    merged_df, metrics = observed(
        co_group(["name"], **contact_dfs).agg(
            string_agg("email.value").alias("emails"),
            string_agg("phone.value").alias("phones"),
            F.coalesce(F.min("address.value"), F.lit("")).alias("address"),
        ),
        without_email=F.expr("count_if(emails = '')"),
        without_phone=F.expr("count_if(phones = '')"),
        without_address=F.expr("count_if(address = '')"),
    )
    write_csv(merged_df, output, quoteAll="true", **_QUOTED_TSV_OPTIONS)
    return Outcome(
        read_csv(spark, output, merged_df.schema, **_QUOTED_TSV_OPTIONS).fillna(""),
        metrics.get,
    )
