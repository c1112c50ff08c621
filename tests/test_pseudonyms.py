"""Pseudonymous lines against a direct replacement, and the visits built from them."""

import hashlib
import re

from footfall.operators.pseudonyms import pseudonymise
from footfall.plans.ingest import pseudonymise_lines
from footfall.plans.logs import LogPipeline
from footfall.sources import tables

KEY = "made up for the tests"


def direct(line: str) -> str:
    key = hashlib.sha256(KEY.encode()).hexdigest()

    def hidden(kind):
        def of(match):
            inner = hashlib.sha256(f"{key}{kind}:{match[2]}".encode()).hexdigest()
            return match[1] + hashlib.sha256((key + inner).encode()).hexdigest()[:32] + match[3]
        return of

    line = re.sub(r"(mac=')([\w:]+)(')", hidden("device"), line, flags=re.A)
    line = re.sub(r"(identity=')([^'@]+)([^']*')", lambda m: m[0] if m[2] == "anonymous" else hidden("account")(m), line)
    return re.sub(r"((?:client_ip|src|dst)='?)[0-9.]+", r"\g<1>0.0.0.0", line)


def test_lines_match_a_direct_replacement(spark, small):
    lines = tables.read_table(spark, small, "ap_syslog").select("line")
    key = spark.createDataFrame([(KEY,)], "key STRING")
    got = sorted(r.line for r in pseudonymise(lines, key).collect())
    assert got == sorted(direct(r.line) for r in lines.collect())


def test_odd_lines(spark):
    # Made-up lines: no secrets, empty and cut fields, placeholder logins, two devices, line breaks, letters beyond ASCII.
    odd = ["", "mac=''", "identity='@x' identity=''", "identity='anonymous' identity='anonymous@a.example'",
           "identity='anonymous2@a.example'", "identity='cut off", "mac='0A:1b' client_mac='0a:1b' mac='zz-1'",
           "a\nidentity='Zoë \n$1\\@b@c'\n", "src=1.2.3.4:80 dst='::1' client_ip='9.9.9.9'", "mac='a'mac='a'"]
    rows = spark.createDataFrame([(i, line) for i, line in enumerate([*odd, None])], "i INT, line STRING")
    got = {r.i: r.line for r in pseudonymise(rows, spark.createDataFrame([(KEY,)], "key STRING")).collect()}
    assert got == {i: direct(line) for i, line in enumerate(odd)} | {len(odd): None}
    assert got[0] == "" and got[1] == odd[1] and got[2] == odd[2] and got[3] == odd[3] and got[5] == odd[5]
    first, second = re.findall(r"mac='(\w{32})'", got[6])
    assert first != second


def test_each_pattern_is_searched_for_once_per_line(spark):
    lines = spark.createDataFrame([("mac='a'",)], "line STRING")
    plan = pseudonymise(lines, spark.createDataFrame([(KEY,)], "key STRING"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all(") == 2


def test_the_same_visits_follow_and_the_key_stays_out_of_plans(spark, tiny):
    def visits(lines):
        spans = LogPipeline(lines.filter("job = 'syslog_raw'").select("received_ns", "line")).spans()
        return sorted((r.start_time, r.end_time, r.user_type) for r in spans.collect())

    raw = tables.read_table(spark, tiny, "ap_syslog")
    hidden = pseudonymise_lines(spark, tiny)
    assert hidden.columns == ["received_ns", "line", "job", "host"]
    assert visits(hidden) == visits(raw)
    again = sorted(map(tuple, hidden.collect()))
    assert again == sorted(map(tuple, pseudonymise_lines(spark, tiny).collect()))
    assert again != sorted(map(tuple, pseudonymise_lines(spark, tiny, "another key").collect()))
    plan = pseudonymise(raw, spark.createDataFrame([(KEY,)], "key STRING"))._jdf.queryExecution().toString()
    assert KEY not in plan and hashlib.sha256(KEY.encode()).hexdigest() not in plan
