"""Exported responses of a paged log-store query, flattened to log entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The part of a response body the entries come from.
RESPONSE_SCHEMA = ("struct<status:string, data:struct<resultType:string, "
                   "result:array<struct<stream:map<string,string>, values:array<string>>>>>")

# Only what the JSON standard allows counts as JSON.
STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def mark_pages(pages: DataFrame) -> DataFrame:
    """Add ``parsed`` (the decoded body) and ``usable`` (status 200 with a result list).

    The body is read as the only element of a list, so that text after the
    response makes it invalid.
    """
    read = F.from_json(F.concat(F.lit('{"pages":['), F.col("body"), F.lit("]}")),
                       f"struct<pages:array<{RESPONSE_SCHEMA}>, invalid:string>",
                       STRICT | {"columnNameOfCorruptRecord": "invalid"})
    parsed = F.when(read["invalid"].isNull() & (F.size(read["pages"]) == 1), F.get(read["pages"], F.lit(0)))
    return (pages.withColumn("parsed", parsed)
            .withColumn("usable", F.coalesce((F.col("status") == 200) & F.col("parsed.data.result").isNotNull(),
                                             F.lit(False))))


def _entries(marked: DataFrame) -> DataFrame:
    streams = (marked.filter("usable")
               .select("page_id", "status", F.explode("parsed.data.result").alias("s")))
    return (streams.select("page_id", "status", F.col("s.stream").alias("labels"), F.explode("s.values").alias("v"))
            .withColumn("v", F.from_json("v", "array<string>", STRICT))
            .select("page_id", "status",
                    F.try_element_at("v", F.lit(1)).try_cast("bigint").alias("received_ns"),
                    F.try_element_at("v", F.lit(2)).alias("line"),
                    F.try_element_at("labels", F.lit("job")).alias("job"),
                    F.try_element_at("labels", F.lit("host")).alias("host")))


def page_entries(marked: DataFrame) -> DataFrame:
    """One row per ``[ns, line]`` entry of every usable page, with the stream's job and host; malformed ones are left out."""
    return _entries(marked).filter("received_ns is not null and line is not null").drop("status")


def quarantined_pages(marked: DataFrame) -> DataFrame:
    """Pages with an error status, with a body that is not a valid response, or with a malformed entry."""
    damaged = _entries(marked).filter("received_ns is null or line is null").select("page_id", "status").distinct()
    return marked.filter(~F.col("usable")).select("page_id", "status").unionByName(damaged)


# DuckDB statement over the stored pages, stating what page_entries returns for usable pages.
INGEST_LOKI_PAGES_SQL = """
WITH p AS (SELECT page_id, body FROM loki_pages
           WHERE status = 200 AND json_valid(body) AND json_type(body, '$.data.result') = 'ARRAY'),
s AS (SELECT page_id, unnest(from_json(json_extract(body, '$.data.result'),
                                       '[{"stream": "MAP(VARCHAR, VARCHAR)", "values": "VARCHAR[][]"}]')) AS st
      FROM p),
v AS (SELECT page_id, st.stream AS labels, unnest(st."values") AS e FROM s)
SELECT page_id, try_cast(e[1] AS BIGINT) AS received_ns, e[2] AS line, labels['job'] AS job, labels['host'] AS host
FROM v WHERE try_cast(e[1] AS BIGINT) IS NOT NULL AND e[2] IS NOT NULL
"""
