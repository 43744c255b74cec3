"""Test that connected components does not broadcast its intermediate tables."""

from tillwise.operators import components
from tillwise.runtime import write_through


def test_contraction_tables_are_not_broadcast(spark, monkeypatch, capsys):
    def explain_and_write_through(df):
        df.explain()
        return write_through(df)

    monkeypatch.setattr(components, "write_through", explain_and_write_through)
    components_df = components.connected_components(
        spark.range(60).selectExpr("id", "id + 1"), max_task_edges=50
    )
    assert sorted(components_df.collect()) == [(node, 0) for node in range(61)]
    components_df.explain()
    plans = capsys.readouterr().out
    assert "Join" in plans and "Broadcast" not in plans
