"""End-to-end CLI tests of the store lifecycle, using small synthetic dump files."""

import gzip

import pytest

from editatlas.cli import main
from editatlas.jobs.load import get_loaded_dump_dates
from editatlas.plans.catalog import discover_queries
from editatlas.storage import layout
from editatlas.storage.store import Store
from tests.support import (
    assert_same_rows,
    make_rectangle_ring,
    make_insert_statement,
    make_revision_records,
    page_xml,
    make_polygon_geojson,
    write_dump,
)

EDIT_WAR_PAGE_XML = page_xml(make_revision_records(1, "AABABcB", "xxxxxxx"))
NO_REVERTS_PAGE_XML = page_xml(make_revision_records(2, "cd-", "xyz"))


@pytest.fixture(scope="module")
def site(tmp_path_factory):
    site_dir = tmp_path_factory.mktemp("site")
    feature_template = '{"properties": {"gid": %d, "name": "%s"}, "geometry": %s}\n'
    (site_dir / "countries").write_text(
        feature_template
        % (7, "France", make_polygon_geojson(make_rectangle_ring(0, 0, 10, 10)))
    )
    (site_dir / "provinces").write_text(
        feature_template
        % (70, "North", make_polygon_geojson(make_rectangle_ring(0, 5, 10, 10)))
    )
    (site_dir / "blocks").write_text(
        "network,iso2\n192.0.2.0/24,NA\n192.0.2.100/32,FR\nbad,XX\n"
    )
    (site_dir / "editions").write_text(
        "Language\tLanguage (local)\tWiki\tArticles\tTotal\tEdits\tUsers\n"
        + "".join(f"L\tL\t{code}\t1\t1\t1\t1\n" for code in ("aa", "b-b", "absent"))
    )
    tags = [make_insert_statement((1, 1, 6, 1), (2, 2, 1, 1))]
    for wiki in ("aawiki", "b_bwiki", "unlistedwiki"):
        write_dump(
            site_dir / "dumps",
            wiki,
            "20200120",
            [EDIT_WAR_PAGE_XML, NO_REVERTS_PAGE_XML],
            tags,
        )
    write_dump(site_dir / "newer", "aawiki", "20210120", [NO_REVERTS_PAGE_XML], [])
    write_dump(
        site_dir / "newer",
        "b_bwiki",
        "20210120",
        [NO_REVERTS_PAGE_XML, NO_REVERTS_PAGE_XML],
        tags,
    )
    return site_dir


def run(site, command):
    assert main([arg.replace("@", f"{site}/") for arg in command.split()]) == 0


def test_load_query_and_reload(spark, site):
    store = Store(spark, f"{site}/store")
    with pytest.raises(ValueError, match="not set up"):
        run(site, "reload --store @store --dumps @dumps")
    layer_args = (
        "--countries @countries --provinces @provinces --hexbins grid=@provinces"
    )
    run(site, f"init --store @store {layer_args} --ip-blocks @blocks")
    run(
        site,
        "load-all --store @store --dumps @dumps --date 20200120 --editions @editions",
    )
    flows = [(7, "NA", 2, 2), (7, "FR", 1, 1), (7, None, 1, 1)]
    expected = [(wiki, *flow) for wiki in ("aawiki", "b_bwiki") for flow in flows]
    assert_same_rows(store.read(layout.COUNTRY_ANON_EDITS), expected)
    invalid_dumps = store.read(layout.DUMP_REPORTS).filter("NOT sound")
    assert_same_rows(invalid_dumps.select("wiki", "num_pages"), [("absentwiki", 0)])

    run(site, "query --name local_edit_share --data @store --save @shares")
    shares = spark.read.parquet(f"{site}/shares").filter("wiki = 'aawiki'")
    assert_same_rows(shares, [("aawiki", 7, "FR", 3, 1, 1 / 3)])
    queries = discover_queries()
    assert_same_rows(
        queries["hexbin_density"](spark, store.root), [("grid", 70, 2, 2, 14, 2)]
    )
    assert queries["controversy_by_country"](spark, store.root).first().top_score == 6
    with pytest.raises(ValueError, match="a store lacks"):
        queries["revert_events"](spark, store.root)

    statement = (
        "SELECT count(*) FROM view_article_anon_revisions JOIN wiki_sizes USING (wiki)"
    )
    main(
        [
            "sql",
            "--store",
            store.root,
            "--statement",
            statement,
            "--save",
            f"{site}/count",
        ]
    )
    assert spark.read.parquet(f"{site}/count").first()[0] == 8
    assert_same_rows(
        spark.table("stored_wikis").select("name"), [("aawiki",), ("b_bwiki",)]
    )

    for _ in range(2):
        run(site, "reload --store @store --dumps @newer")
        years = {wiki: date.year for wiki, date in get_loaded_dump_dates(store).items()}
        assert years == {"aawiki": 2021, "b_bwiki": 2020}
        assert_same_rows(store.read(layout.ARTICLE_PROVINCE), [("b_bwiki", 1, 70)])
        assert store.read(layout.REVISIONS).count() == 3 + 10
    with pytest.raises(SystemExit, match="b_bwiki"):
        run(
            site,
            "load-wiki --store @store --dumps @newer --date 20210120 --wikis b_bwiki",
        )


def test_csv_exports_round_trip(spark, site):
    source_args = "--dumps @dumps --wikis aawiki"
    run(site, f"extract-revisions --store @export {source_args} --ip-blocks @blocks")
    run(site, f"score --store @export {source_args}")
    (site / "csv").mkdir()
    for table, name in (
        ("revisions", "history-revisions"),
        ("controversy", "controversy_scores"),
    ):
        (file,) = site.glob(
            f"export/{table}_csv/*/wiki=aawiki/dump_date=2020-01-20/*.csv.gz"
        )
        assert b"192.0.2" not in gzip.decompress(file.read_bytes())
        (site / "csv" / f"aawiki-20200120-{name}.csv.gz").write_bytes(file.read_bytes())
    run(site, "load-revisions --store @reloaded --dumps @csv --date 20200120")
    run(site, "load-scores --store @reloaded --dumps @csv --date 20200120")
    exported = Store(spark, f"{site}/export")
    reloaded = Store(spark, f"{site}/reloaded")
    revisions = exported.read(layout.REVISION_EXPORT).drop("dump_date")
    assert_same_rows(reloaded.read(layout.REVISIONS), revisions)
    assert_same_rows(
        reloaded.read(layout.PAGE_CONTROVERSY).drop("wiki"), [(0, 1, 6), (0, 2, 0)]
    )

    (site / "csv" / "aawiki-20210120-controversy_scores.csv").write_text(
        "ns,pageid,controversy\n"
    )
    run(site, "load-scores --store @reloaded --dumps @csv --date 20210120")
    assert reloaded.read(layout.PAGE_CONTROVERSY).isEmpty()


def test_list_describes_every_query(capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(discover_queries())
