"""Physical plans: no Python in the batch path, pushed filters and pruned scans."""

import re

from footfall.plans import logs


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_visit_pipeline_has_no_row_or_group_python(spark, tiny):
    p = logs.LogPipeline.from_tables(spark, tiny)
    for df in (p.resolve(), p.sequences.events, p.spans()):
        text = plan(df)
        for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
            assert python_node not in text
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "line" not in p.visit_events.columns


def test_events_with_lines_are_shuffled_by_chunk_only(spark, tiny):
    text = plan(logs.LogPipeline.from_tables(spark, tiny).debounced)
    joins = re.findall(r"SortMergeJoin(?:\(.*?\))? \[(.*?)\]", text)
    assert joins and not any(re.search(r"\bus#", keys) for keys in joins)


def test_stages_with_lines_are_stored_compactly(spark, tiny):
    p = logs.LogPipeline.from_tables(spark, tiny)
    for stage in (p.parsed, p.flow_events):
        assert all(file.endswith(".zstd.parquet") for file in stage.inputFiles())


def test_numbering_visits_shuffles_associations_only(spark, tiny):
    text = plan(logs.LogPipeline.from_tables(spark, tiny).kept_associations())
    filters = re.findall(r"Filter (.*)\n.*FileScan parquet \[[^\]]*\bline#", text)
    assert filters and all("<=> association" in condition for condition in filters)


def test_few_events_take_few_tasks(spark, tiny):
    events = logs.LogPipeline.from_tables(spark, tiny).visit_events
    assert len(events.inputFiles()) < int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_scan_pushes_job_filter_and_prunes_columns(spark, tiny):
    text = plan(logs.ap_hourly_load(spark, tiny))
    assert "PushedFilters: [IsNotNull(job), EqualTo(job,syslog_raw)]" in text
    assert "ReadSchema: struct<line:string,job:string>" in text
