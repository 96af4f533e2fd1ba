"""Test custom layers, new layer releases and two-table IP maps on synthetic shapes and networks."""

from editatlas.cli import main
from editatlas.jobs import layers
from editatlas.literals import small_table
from editatlas.storage import layout
from editatlas.storage.store import Store
from tests.support import assert_same_rows, make_rectangle_ring, make_polygon_geojson

FEATURE_TEMPLATE = '{"properties": {%s}, "geometry": %s}\n'
WEST = make_polygon_geojson(make_rectangle_ring(0, 0, 2, 2))
EAST = make_polygon_geojson(make_rectangle_ring(2, 0, 4, 2))


def make_store_with_article(spark, base_dir):
    store = Store(spark, f"{base_dir}/store")
    row_by_table = {
        layout.ARTICLE_GEOTAG_PRIMARY: ("aawiki", 1, 7, True, 1, 1),
        layout.ARTICLE_ANON_EDITS: ("aawiki", 7, "NA", 3),
    }
    for table, row in row_by_table.items():
        store.replace(table, small_table(spark, [row], table.columns))
    return store


def test_add_layer_generates_ids_and_preserves_attributes(spark, tmp_path):
    store = make_store_with_article(spark, tmp_path)
    features = [
        ("", "null"),
        ('"a b": "z", "shape": 5', WEST),
        *[('"a b": "y"', EAST)] * 2,
    ]
    (tmp_path / "zones").write_text(
        "".join(FEATURE_TEMPLATE % feature for feature in features)
    )
    for key, order in ((None, [None, "z", "y", "y"]), ("a b", ["y", "y", "z", None])):
        layer_df, placements_df = layers.add_layer(
            store, "zones", f"{tmp_path}/zones", "`a b` string, shape int", key
        )
        expected = [
            (gid, name, 5 if name == "z" else None) for gid, name in enumerate(order, 1)
        ]
        assert_same_rows(layer_df.select("gid", "properties.*"), expected)
        assert_same_rows(placements_df, [("aawiki", 7, order.index("z") + 1)])


def test_replace_layer_recomputes_article_placements_and_edit_flows(spark, tmp_path):
    store = make_store_with_article(spark, tmp_path)
    for name, shape, flows in (
        ("old", WEST, [("aawiki", 4, "NA", 1, 3)]),
        ("new", EAST, []),
    ):
        (tmp_path / name).write_text(
            FEATURE_TEMPLATE % ('"gid": 4, "name": "France"', shape)
        )
        layer_args = f"--layer countries --features {tmp_path / name}"
        main(f"replace-layer --store {store.root} {layer_args}".split())
        assert_same_rows(store.read(layout.COUNTRY_ANON_EDITS), flows)
        assert store.read(layout.ARTICLE_COUNTRY).count() == len(flows)
    assert store.read(layout.COUNTRIES).first().iso_a2 == "FR"


def test_build_ip_map_flattens_nested_blocks_into_disjoint_ranges(spark, tmp_path):
    blocks = [
        "10.0.0.0/24,1",
        "10.0.1.0/24,1",
        "10.0.0.16/28,2",
        "10.0.0.32/28,9",
        "ff00::/8,2",
        "x,1",
    ]
    (tmp_path / "blocks").write_text("\n".join(["network,location_id", *blocks]))
    (tmp_path / "places").write_text("location_id,iso2\n1,NA\n2,FR\n")
    store = Store(spark, f"{tmp_path}/store")
    file_args = f"--ip-blocks {tmp_path}/blocks --locations {tmp_path}/places"
    main(f"build-ip-map --store {store.root} {file_args}".split())
    ip_ranges = [(0, 15, "NA"), (16, 31, "FR"), (48, 511, "NA")]
    expected = [
        (*(f"{0xFFFF0A000000 + n:032x}" for n in r[:2]), r[2]) for r in ip_ranges
    ]
    assert_same_rows(
        store.read(layout.IP_RUNS), [*expected, ("ff" + "0" * 30, "f" * 32, "FR")]
    )
    assert_same_rows(store.read(layout.UNKNOWN_LOCATIONS), [("10.0.0.32/28", "9")])
