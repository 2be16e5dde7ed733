from contextlib import ExitStack

from spotwatt.llm.staging import session_settings

SKEW_JOIN_CONFIG_KEY = "spark.sql.adaptive.forceOptimizeSkewedJoin"


def test_settings_are_restored_only_after_last_overlapping_context_exits(spark):
    session = spark.newSession()
    session.conf.set(SKEW_JOIN_CONFIG_KEY, "false")
    with ExitStack() as first_context:
        first_context.enter_context(
            session_settings(session, {SKEW_JOIN_CONFIG_KEY: "true"})
        )
        with session_settings(session, {SKEW_JOIN_CONFIG_KEY: "true"}):
            first_context.close()
            assert session.conf.get(SKEW_JOIN_CONFIG_KEY) == "true"
    assert session.conf.get(SKEW_JOIN_CONFIG_KEY) == "false"
