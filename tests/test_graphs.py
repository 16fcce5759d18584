import random

from tests.builders import at, create_dataframe, to_sorted_tuples
from wakeline.operators import graphs
from wakeline.sources.scratch import materialize

CONTACT_SCHEMA = "mmsi_a bigint, mmsi_b bigint, event_timestamp timestamp"
ORIGIN_SCHEMA = "mmsi bigint, reached_at timestamp"


def test_connected_components_handles_chains_stars_and_degenerate_edges(
    spark, scattered_tasks
):
    chain = random.Random(1).sample(range(-500, 500), 1000)
    edges = [*zip(chain, chain[1:]), *((5000, spoke) for spoke in range(1000, 1400))]
    edges += [(7001, 7000), (7000, 7001), (8000, 8000), (None, 9000)]
    expected = (
        dict.fromkeys(chain, -500)
        | dict.fromkeys([*range(1000, 1400), 5000], 1000)
        | {7000: 7000, 7001: 7000}
    )
    assert to_sorted_tuples(
        graphs.connected_components(
            create_dataframe(spark, "a bigint, b bigint", edges)
        )
    ) == sorted(expected.items())


def test_empty_graph_has_no_components(spark):
    assert graphs.connected_components(
        create_dataframe(spark, "a bigint, b bigint", [])
    ).isEmpty()


def test_contact_propagates_only_if_source_was_reached_strictly_earlier(spark):
    contacts = [(1, 2, 0), (1, 3, 5), (3, 4, 5), (5, 3, 6), (5, 6, 2), (1, 7, 9)]
    contacts_df = create_dataframe(
        spark, CONTACT_SCHEMA, [(a, b, at(second)) for a, b, second in contacts]
    )
    origins_df = create_dataframe(
        spark,
        ORIGIN_SCHEMA,
        [(1, at(0)), (5, at(50)), (7, at(9)), (8, at(1)), (None, at(0)), (9, None)],
    )
    traced_df = graphs.trace_contacts(contacts_df, origins_df)
    assert to_sorted_tuples(traced_df) == [
        (1, 0, True),
        (3, 5, False),
        (5, 6, False),
        (7, 9, True),
        (8, 1, True),
    ]


def test_distributed_tracing_matches_sequential_reference(spark, scattered_tasks):
    rng = random.Random(2)
    contacts = [(*rng.sample(range(300), 2), rng.randrange(200)) for _ in range(700)]
    contacts += [(1000 + i, 1001 + i, i + 1) for i in range(190)]
    reached_at = {0: 20, 1: 90, 1000: 0}
    origins_df = create_dataframe(
        spark,
        ORIGIN_SCHEMA,
        [(mmsi, at(second)) for mmsi, second in reached_at.items()],
    )
    for a, b, second in sorted(contacts, key=lambda contact: contact[2]):
        for source, target in ((a, b), (b, a)):
            if reached_at.get(source, second) < second:
                reached_at[target] = min(second, reached_at.get(target, second))

    traced_df = graphs.trace_contacts(
        create_dataframe(
            spark, CONTACT_SCHEMA, [(a, b, at(second)) for a, b, second in contacts]
        ),
        origins_df,
    )
    assert to_sorted_tuples(traced_df, "mmsi", "reached_at") == sorted(
        reached_at.items()
    )


def test_contacts_are_materialized_once_across_iterations(spark, monkeypatch):
    materialized_columns = []
    monkeypatch.setattr(
        graphs,
        "materialize",
        lambda df: materialized_columns.append(df.columns) or materialize(df),
    )
    contacts_df = create_dataframe(
        spark, CONTACT_SCHEMA, [(i, i + 1, at(i + 1)) for i in range(3)]
    )
    assert (
        graphs.trace_contacts(
            contacts_df, create_dataframe(spark, ORIGIN_SCHEMA, [(0, at(0))])
        ).count()
        == 4
    )
    assert (
        sum("mmsi_a" in columns for columns in materialized_columns)
        == 1
        < sum("before" in columns for columns in materialized_columns)
    )
