"""Tests comparing spatial jobs with all-pairs SQL on data dense enough to subdivide grid cells several times."""

import random
from datetime import timedelta

import pytest

from airsift.operators.components import connected_components
from airsift.reports import spatial
from airsift.statements import build_statement
from tests.support import (
    NOON,
    assert_same_rows,
    make_curated_row,
    run_duckdb_query,
    write_tables,
)

# (centre, spread in degrees, station count). The two tiny clusters are 5 km apart, so only some cross-cluster pairs link.
STATION_CLUSTERS = [
    ((48.0, 11.0), 0.08, 120),
    ((48.0, 11.0), 0.002, 60),
    ((48.02, 11.03), 0.0, 25),
    ((0.001, 30.0), 0.00001, 45),
    ((0.045966, 30.0), 0.00001, 45),
    ((-40.0, 180.0), 0.05, 40),
    ((20.0, -60.0), 0.25, 80),
]


def generate_dense_rows() -> list[dict]:
    rng, rows = random.Random(11), []
    for (latitude, longitude), spread, num_stations in STATION_CLUSTERS:
        for _ in range(num_stations):
            name = f"{rng.getrandbits(40):x}"
            coordinates = {
                "latitude": round(latitude + rng.uniform(-spread, spread), 7),
                "longitude": round(
                    (longitude + rng.uniform(-spread, spread) + 180) % 360 - 180, 7
                ),
            }
            for hour, high_index_probability in [
                (0, 0.1),
                (1, 0.02),
                (2, 0.02),
                (4, 0.8),
            ]:
                air_index = (
                    rng.randint(100, 200)
                    if rng.random() < high_index_probability
                    else rng.randint(0, 99)
                )
                if rng.random() < 0.95:
                    rows.append(
                        make_curated_row(
                            name,
                            NOON + timedelta(hours=hour),
                            air_index=air_index,
                            **coordinates,
                        )
                    )
    return rows


@pytest.mark.parametrize(
    "job",
    [
        spatial.station_zones,
        spatial.regional_pollution_events,
        spatial.neighbour_deviation,
        spatial.interpolated_index_map,
    ],
)
def test_spatial_job_matches_reference_sql_on_dense_clusters(spark, tmp_path, job):
    dense_dir = write_tables(tmp_path, curated_store=generate_dense_rows())
    assert_same_rows(
        job(spark, dense_dir),
        run_duckdb_query(build_statement(job.__name__), dense_dir),
    )


def test_connected_components_of_long_chain_star_and_pair(spark):
    nodes = [str(node_id) for node_id in random.Random(2).sample(range(10**6), 402)]
    chain = nodes[:300]
    star = nodes[300:400]
    pair = nodes[400:]
    edges = [
        *zip(chain, chain[1:]),
        *((spoke, star[0]) for spoke in star),
        tuple(pair),
        tuple(reversed(pair)),
    ]
    labels_df = connected_components(spark.createDataFrame(edges, "a STRING, b STRING"))
    components = {}
    for node, component in labels_df.collect():
        components.setdefault(component, []).append(node)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, [chain, star, pair])
    )
