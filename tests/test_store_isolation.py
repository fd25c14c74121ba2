"""Tests that feature retrieval is independent of other stores and of the order of requested entities."""

from riskloom.definitions import Catalog, Entity, FeatureView
from riskloom.sources.batch import FileSource
from riskloom.sources.warehouse import Warehouse
from riskloom.store import FeatureStore
from tests.support import at, create_df, values


def make_store_with_score(
    spark, base_dir, score: int, namespace: str | None = None
) -> FeatureStore:
    schema = "customer_id string, score int, event_timestamp timestamp_ntz, created_at timestamp_ntz"
    create_df(
        spark, schema, [("a", score, at("2025-01-01"), at("2025-01-01"))]
    ).write.parquet(f"{base_dir}/scores")
    view = FeatureView(
        "scores",
        Entity("customer", ("customer_id",)),
        FileSource(f"{base_dir}/scores"),
        {"score": "int"},
    )
    return FeatureStore(spark, Catalog([view], []), f"{base_dir}/snapshots", namespace)


def test_stores_that_share_a_namespace_serve_their_own_snapshots(spark, tmp_path):
    Warehouse(spark, "shared").create_namespace(str(tmp_path / "shared"))
    prod_store, dev_store = (
        make_store_with_score(spark, tmp_path / str(score), score, "shared")
        for score in (1, 2)
    )
    customers_df = create_df(spark, "customer_id string", [("a",)])
    prod_store.materialize("scores")
    dev_store.materialize_incremental("scores", at("2025-07-01"))
    assert values(dev_store.latest(customers_df, ["scores:score"])) == [("a", 2)]
    dev_store.materialize("scores")
    assert [
        values(store.latest(customers_df, ["scores:score"]))
        for store in (prod_store, dev_store)
    ] == [[("a", 1)], [("a", 2)]]


def test_fetch_preserves_fields_missing_from_first_entity(spark, tmp_path):
    entities = [{"customer_id": "a"}, {"customer_id": "b", "term_months": 12}]
    result_df = make_store_with_score(spark, tmp_path, 1).fetch(
        ["scores:score"], entities
    )
    assert values(result_df) == [("a", None, 1), ("b", 12, None)]
