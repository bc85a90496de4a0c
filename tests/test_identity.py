"""Tests for grouping linked city names into connected components across graph topologies."""

import random

import pytest

from tests.compare import assert_same_rows
from townledger.operators import identity
from townledger.operators.ordering import create_local_df

_NAMES = [f"city {n:03d}" for n in random.Random(0).sample(range(150), 150)]

GRAPH_TOPOLOGIES = {
    "chain": [
        (name, str(n + offset)) for n, name in enumerate(_NAMES) for offset in (0, 1)
    ],
    "one code": [(name, "7") for name in _NAMES],
    "scattered": list(
        zip(_NAMES * 2, map(str, random.Random(1).choices(range(350), k=300)))
    ),
}


def compute_reference_components(edges):
    groups = []
    for name, code in edges:
        overlapping = [
            group for group in groups if name in group[0] or code in group[1]
        ]
        names = {name}.union(*(group[0] for group in overlapping))
        codes = {code}.union(*(group[1] for group in overlapping))
        groups = [group for group in groups if group not in overlapping] + [
            (names, codes)
        ]
    return [
        (name, min(names), len(names), len(codes))
        for names, codes in groups
        for name in names
    ]


@pytest.mark.parametrize("shape", GRAPH_TOPOLOGIES)
def test_name_groups_match_reference_components(spark, shape):
    edges = GRAPH_TOPOLOGIES[shape]
    ledger_df = create_local_df(
        spark, [*edges[::2], (None, "7")], "city string, cod_budget string"
    )
    city_codes_df = create_local_df(spark, edges[1::2], "city string, value string")
    groups_df = identity.with_group_sizes(
        identity.name_groups(ledger_df, city_codes_df)
    )
    assert_same_rows(groups_df, compute_reference_components(edges))


def test_connected_components_converges_on_long_chain(spark):
    edges_df = spark.range(20_000).selectExpr("id + 1 AS high", "id AS low")
    assert identity.connected_components(edges_df).groupBy("low").count().collect() == [
        (0, 20_000)
    ]
