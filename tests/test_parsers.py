"""Parser tests using synthetic dump text, much of it deliberately malformed."""

import bz2
import datetime as dt
import gzip

import pytest

from editatlas.reports.dump_diff import history_dump_diff
from editatlas.sources.dumps import DumpFolder
from editatlas.sources.editions import parse_editions, read_edition_file
from editatlas.sources.geotag_sql import select_valid_tags, parse_tuples
from editatlas.sources.history_xml import (
    FRAGMENT_SETTING,
    flatten_revisions,
    parse_pages,
)
from editatlas.sources.tables import SCHEMAS, TAG_FIELDS
from tests import brute_force
from tests.support import (
    DELIVERY_DATE,
    assert_same_rows,
    make_insert_statement,
    make_revision_records,
    page_xml,
    table,
    write_dump,
)

PAGE_XML = """<page><title>T</title><ns>0</ns><id>4294967300</id><redirect title="U"/>
  <revision><id>12</id><timestamp>2018-03-11T02:30:00Z</timestamp>
    <contributor><username>u</username><id>0</id></contributor>
    <comment>&lt;/page&gt; &lt;id&gt;5&lt;/id&gt;</comment><sha1>null</sha1></revision>
  <revision><id>11</id><parentid>12</parentid><timestamp>2018-01-01T00:00:00Z</timestamp>
    <contributor deleted="deleted"/><text id="7"/><sha1/></revision>
  <revision><id>13</id><timestamp>2016-02-29T23:59:59Z</timestamp>
    <contributor><ip> 192.0.2.1</ip></contributor></revision>
</page>"""
VALID_PAGES = [
    PAGE_XML,
    PAGE_XML.replace("<page>", '<page xmlns="urn:example">'),
    PAGE_XML.replace("<page>", '<page note="a>b">'),
    PAGE_XML.replace(
        "<title>", "<other><revision></revision><revision></revision></other><title>"
    ),
    PAGE_XML.replace("<title>", "<!-- </revision><revision> --><title>"),
    PAGE_XML.replace("<page>", '<page xmlns:m="urn:example">').replace(
        "revision>", "m:revision>"
    ),
    PAGE_XML.replace("<id>0</id>", "<id/>"),
    PAGE_XML.replace("<comment>", "<comment><![CDATA[</revision>]]>"),
    PAGE_XML.replace("<ns>0</ns>", "").replace("</page>", "<ns>0</ns></page>"),
    '<m:page xmlns:m="urn:example"><m:ns>-1</m:ns><m:id>3</m:id></m:page>',
]
MALFORMED_PAGES = [
    "",
    "text",
    PAGE_XML[:200],
    PAGE_XML[:-1],
    PAGE_XML + "junk",
    PAGE_XML + PAGE_XML,
    PAGE_XML.replace("page>", "leaf>"),
    PAGE_XML.replace("<title>T", "<title>T & U"),
    PAGE_XML.replace("<ns>0</ns>", ""),
    PAGE_XML.replace("<id>4294967300", "<id>1.5"),
    PAGE_XML.replace("<id>11</id>", "<id/>"),
    PAGE_XML.replace("<id>0</id>", "<id>u</id>"),
    PAGE_XML.replace("2018-01-01T00:00:00Z", ""),
    PAGE_XML.replace("2016-02-29", "2017-02-29"),
    PAGE_XML.replace("23:59:59Z", "24:00:00Z"),
    PAGE_XML.replace("23:59:59Z", "23:59:59"),
]

INSERT = b"INSERT INTO `geo_tags` VALUES "
GEOTAG_TUPLE = b"(1,2,'earth',1,-1.5,2.25,10,'city','name','NA','07')"
SQL_LINES = [
    b"",
    b"-- INSERT (1,2,'x')",
    b"LOCK TABLES `geo_tags` WRITE;",
    INSERT
    + GEOTAG_TUPLE
    + b","
    + GEOTAG_TUPLE.replace(b"1,-1.5,2.25,10", b"0,NULL,NULL,NULL")
    + b";",
    b"INSERT INTO `geo_tags` (`gt_id`,`gt_page_id`) VALUES " + GEOTAG_TUPLE + b";\r",
    *[
        INSERT + GEOTAG_TUPLE.replace(b"'name'", name) + b"," + GEOTAG_TUPLE + b";"
        for name in [
            b"'a),(b);'",
            b"'NULL'",
            b"NULL",
            b"''",
            b"' VALUES '",
            rb"'O\'x \"q\" b\\'",
            rb"'\0\b\n\r\t\Z\%\_\q\\n'",
            b"'bad\xe2\x82 \xef\xbf\xbd \xe2\x80\xa8'",
            b"'one','too many'",
        ]
    ],
    INSERT + GEOTAG_TUPLE + b",(3,4,'ear",
    INSERT + GEOTAG_TUPLE + b",(3,4",
    INSERT + b"(),(1,2,'earth');",
    *[
        INSERT + GEOTAG_TUPLE.replace(*replacement) + b";"
        for replacement in [
            (b"(1,", b"(NULL,"),
            (b"(1,", b"(x,"),
            (b"'earth'", b"NULL"),
            (b",1,", b",2,"),
            (b"2.25", b"1000"),
            (b",10,", b",1.5,"),
            (b",10,", b",,"),
        ]
    ],
]

CSV_LINE = '0,1,12,7,"","2018-03-11T02:30:00Z"\r'
CSV_LINES = [
    '"ns","pageid","revisionid","contributorid","iso2","timestamp"\r',
    "ns,pageid",
    CSV_LINE,
    '1,"2",4294967300,"","NA","2018-01-01T00:00:00Z"',
    '1,2,13,0,"a,""b",2018-01-01T00:00:00Z',
    "",
    "x" + CSV_LINE,
    "0," + CSV_LINE,
    CSV_LINE[2:],
    CSV_LINE.replace(",7,", ",7.5,"),
    CSV_LINE.replace(",12,", ",,"),
    CSV_LINE.replace("-03-", "-13-"),
]


@pytest.mark.parametrize("fragment_bytes", [10**6, 300, 1])
def test_parse_pages_matches_stdlib_parser(spark, setting, fragment_bytes):
    setting(FRAGMENT_SETTING, fragment_bytes)
    page_xmls = VALID_PAGES + MALFORMED_PAGES
    history_df = table(
        spark,
        "history_xml",
        [("aawiki", DELIVERY_DATE, *row) for row in enumerate(page_xmls)],
    )
    pages_df, dumps = parse_pages(history_df)
    assert dumps == [("aawiki", DELIVERY_DATE)]
    assert pages_df.filter("is_fragment").isEmpty() == (fragment_bytes == 10**6)
    page_rows = pages_df.filter("NOT is_fragment").orderBy("seq").collect()
    assert [row.problem is None for row in page_rows] == [
        xml in VALID_PAGES for xml in page_xmls
    ]
    assert not any("192.0.2.1" in row.record for row in page_rows if row.problem)
    assert not any(map(brute_force.parse_page, MALFORMED_PAGES))
    expected = []
    for seq, (ns, page, revisions) in enumerate(
        map(brute_force.parse_page, VALID_PAGES)
    ):
        assert page_rows[seq][3:6] == (ns, page, len(revisions))
        expected += [
            (seq, pos, ns, page, *revision) for pos, revision in enumerate(revisions)
        ]
    assert_same_rows(flatten_revisions(pages_df).drop("wiki", "dump_date"), expected)


@pytest.mark.parametrize("fragment_bytes", [10**6, 1])
def test_duplicate_element_handling_is_independent_of_fragment_size(
    spark, setting, fragment_bytes
):
    setting(FRAGMENT_SETTING, fragment_bytes)
    records = make_revision_records(9, "ABC", "xyz")
    xml_with_duplicate = page_xml(records + make_revision_records(9, "DD", "ww")[1:])
    page_xmls = [
        xml.replace("</page>", "<id>5</id></page>")
        for xml in (page_xml(records), xml_with_duplicate)
    ]
    rows = [
        ("aawiki", DELIVERY_DATE + dt.timedelta(days), 0, xml)
        for days, xml in enumerate(page_xmls)
    ]
    pages_df, _ = parse_pages(table(spark, "history_xml", rows))
    assert {row.page for row in pages_df.collect()} == {5}
    assert history_dump_diff(pages_df).collect() == []


def parse_sql(spark, lines):
    rows = [("aawiki", DELIVERY_DATE, *row) for row in enumerate(lines)]
    return parse_tuples(spark.createDataFrame(rows, SCHEMAS["geotag_sql"]))[0]


def test_parse_tuples_matches_reference_parser(spark):
    actual = [
        (row.line_no, None if row.problem else tuple(row[name] for name in TAG_FIELDS))
        for row in parse_sql(spark, SQL_LINES).filter("is_tuple").collect()
    ]
    for line_no, line in enumerate(SQL_LINES):
        assert [tag for n, tag in actual if n == line_no] == brute_force.parse_insert(
            line
        ), line


def test_parses_two_megabyte_insert_line(spark):
    long_name_tuple = GEOTAG_TUPLE.replace(b"name", rb"a\'" * 300_000)
    tags_df = select_valid_tags(
        parse_sql(
            spark,
            [INSERT + b",".join([GEOTAG_TUPLE] * 20_000 + [long_name_tuple]) + b";"],
        )
    )
    assert tuple(tags_df.selectExpr("count(*)", "max(length(gt_name))").first()) == (
        20_001,
        600_000,
    )


def test_preserves_page_order_across_file_splits_and_parts(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", 1000)
    pages = [page_xml(make_revision_records(page, "Ab-", "xy_")) for page in range(60)]
    pages_by_part = {part + 1: pages[5 * part : 5 * part + 5] for part in range(12)} | {
        "": pages
    }
    for part, part_pages in pages_by_part.items():
        filename = f"a+ éwiki-20200120-stub-meta-history{part}.xml"
        (tmp_path / filename).write_text(
            f"<mediawiki><siteinfo/>{''.join(part_pages)}</mediawiki>"
        )
    history_df = DumpFolder(spark, str(tmp_path)).history()
    assert [row.page_xml for row in history_df.orderBy("seq").collect()] == pages
    parsed_df, dumps = parse_pages(history_df)
    assert (
        dumps == [("a+ éwiki", DELIVERY_DATE)]
        and flatten_revisions(parsed_df).count() == 180
    )


def test_corrupt_dumps_are_flagged_without_affecting_valid_dumps(spark, tmp_path):
    pages = [page_xml(make_revision_records(page, "AB", "xy")) for page in range(300)]
    write_dump(
        tmp_path, "wholewiki", "20200120", pages, [make_insert_statement((1, 1, 0, 0))]
    )
    write_dump(tmp_path, "emptywiki", "20200120", [], [])
    valid_gzip = (tmp_path / "wholewiki-20200120-stub-meta-history.xml.gz").read_bytes()
    corrupt_dumps = {
        "cutwiki": valid_gzip[: len(valid_gzip) // 2],
        "midpagewiki": gzip.compress(f"<mediawiki>{pages[0]}{pages[1][:-7]}".encode()),
        "unclosedwiki": gzip.compress(f"<mediawiki>{pages[0]}".encode()),
        "junkwiki": b"not gzip",
        "headlesswiki": gzip.compress(
            f"<mediawiki>{pages[0]}{pages[1][4:]}</mediawiki>".encode()
        ),
    }
    for wiki, content in corrupt_dumps.items():
        (tmp_path / f"{wiki}-20200120-stub-meta-history.xml.gz").write_bytes(content)
    (tmp_path / "gapwiki-20200120-stub-meta-history2.xml.gz").write_bytes(valid_gzip)
    valid_bzip2 = bz2.compress(gzip.decompress(valid_gzip))
    (tmp_path / "bzipwiki-20200120-stub-meta-history.xml.bz2").write_bytes(valid_bzip2)
    folder = DumpFolder(spark, str(tmp_path))
    parsed_rows = parse_pages(folder.history())[0].collect()
    assert {row.wiki for row in parsed_rows if row.problem} == {
        *corrupt_dumps,
        "gapwiki",
    }
    assert sum(row.wiki in ("wholewiki", "bzipwiki") for row in parsed_rows) == 600
    assert folder.history(date=dt.date(2021, 1, 1)).isEmpty()
    assert (
        select_valid_tags(
            parse_tuples(folder.geotags(["wholewiki"], DELIVERY_DATE))[0]
        ).count()
        == 1
    )


def test_dump_is_fully_read_or_yields_an_error_record(spark, tmp_path):
    pages = [page_xml(make_revision_records(page, "AB", "xy")) for page in range(3)]
    prefixed_pages = [
        pages[0],
        VALID_PAGES[-1],
        "<!-- a note -->",
        pages[1],
        VALID_PAGES[-1],
    ]
    pages_by_part = {
        ("beside", ""): pages,
        ("beside", 1): pages[:1],
        ("listed", 1): pages[:1],
        ("listed", 2): pages[1:],
        ("short", 1): pages[:1],
        ("unlisted", 1): pages[:1],
        ("prefixed", ""): prefixed_pages,
        ("cut", ""): [pages[0], pages[1][:60], pages[2]],
    }
    format_filename = "{}-20200120-stub-meta-history{}.xml".format
    for key, part_pages in pages_by_part.items():
        (tmp_path / format_filename(*key)).write_text(
            f"<mediawiki><siteinfo/>{''.join(part_pages)}</mediawiki>"
        )
    for wiki in ("listed", "short"):
        manifest = (
            f"{format_filename(wiki, 1)}\n{'0' * 32}  {format_filename(wiki, 2)}\n"
        )
        (tmp_path / f"{wiki}-20200120-md5sums.txt").write_text(manifest)
    parsed_df, _ = parse_pages(DumpFolder(spark, str(tmp_path)).history())
    counts_df = parsed_df.groupBy("wiki", parsed_df.problem.isNull()).count()
    valid_counts = {
        "beside": 3,
        "listed": 3,
        "short": 1,
        "unlisted": 1,
        "prefixed": 4,
        "cut": 2,
    }
    error_counts = [(wiki, False, 1) for wiki in ("short", "unlisted", "cut")]
    assert_same_rows(
        counts_df,
        error_counts + [(wiki, True, count) for wiki, count in valid_counts.items()],
    )


def test_parses_edition_file(spark, tmp_path):
    path = tmp_path / "editions.tsv"
    path.write_text(
        "Language\tLanguage (local)\tWiki\tArticles\tTotal\tEdits\tAdmins\tUsers\n"
        "Alphish\tAlfa\taa-bb\t1,200\t3,400\t--\t2\t56\n"
    )
    assert_same_rows(
        parse_editions(read_edition_file(spark, str(path))),
        [("aa-bb", "aa_bbwiki", "Alphish", "Alfa", 1200, 3400, None, 56)],
    )
