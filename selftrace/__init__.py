"""selftrace: Spark jobs that turn personal-activity exports into keyed analytical tables.

Health samples, workouts, video likes and watch history, mood journals and spending
workbooks arrive as raw rows, XML, HTML or nested JSON.  The library offers reusable
DataFrame operators (``selftrace.operators``), column functions
(``selftrace.functions``), sources and sinks (``selftrace.sources``), whole source
plans composed from them (``selftrace.plans``), streaming variants
(``selftrace.streaming``) and path-level jobs (``selftrace.jobs``) that read the
landed tables, run a plan and publish its output.
"""

__all__ = ["session"]
