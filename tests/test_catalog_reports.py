"""Tests for catalog report output and options, using a catalog small enough to verify by hand.

All people and password hashes are synthetic test data.
"""

import random
from datetime import date, datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from stackwarden.catalog.integrity import QUARANTINE
from stackwarden.catalog.layout import Layout
from stackwarden.catalog.metadata import attach_concatenated_values
from stackwarden.codes import ResourceType
from stackwarden.plans import accounts, curation, holdings, metadata
from stackwarden.plans.common import open_catalog
from stackwarden.sinks.store import Store
from tests.support import (
    finished_stages,
    links,
    make_registry_rows,
    collect_sorted_rows,
    read_part_files,
    values,
    write_tables,
)

URL = "http://hdl.handle.net/"

METADATA = [
    (4, 1, "dc.title", "Science"),
    (3, 1, "dc.title", "Funded Research"),
    (3, 2, "dc.title", "Theses"),
    (6, 1, "dc.title", "Administrator"),
    (1, 1, "dc.title", "ORIGINAL"),
    (1, 2, "dc.title", "ORIGINAL"),
    (7, 1, "eperson.firstname", "Zoe"),
    (7, 1, "eperson.lastname", "Ash"),
    (7, 2, "eperson.firstname", "Al"),
    (2, 1, "dc.title", 'On "bees"'),
    (2, 1, "dc.relation", "Grant B"),
    (2, 1, "dc.relation.uri", "http://grants.example/b"),
    (2, 1, "dc.identifier", "r9"),
    (2, 1, "dc.identifier", "r2"),
    (2, 1, "dc.date.accessioned", "2024-02-01"),
    (2, 2, "dc.relation", "Grant A, part 1"),
    (2, 2, "dc.date.accessioned", "2024-01-01"),
    (2, 2, "dc.date.accessioned", "2023-12-31"),
]


def write_catalog(output_dir, extra_metadata=(), **changed):
    tables = {
        "registry_entry": [
            *make_registry_rows(),
            (1, "format", None, None, None, None, "a/b", 9, False, None),
            (
                2,
                "format",
                None,
                None,
                None,
                "Text",
                "text/plain",
                2,
                False,
                ["txt", "asc"],
            ),
        ],
        "metadatavalue": values(*METADATA, *extra_metadata),
        "named_resource": [(1, 4), (1, 3), (2, 3), (1, 6)],
        "item": [
            (1, 1, True, False, 1),
            (2, 9, True, False, 2),
            (3, None, True, True, 1),
        ],
        "bitstream": [(1, False), (2, False)],
        "eperson": [(1, "zoe@x.example", False, "z1", "h" * 32), (2, "al@x.example")],
        "handle": [("990001/2", 3, 1), ("1/1", 2, 1), ("1/2", 2, 2)],
        "resourcepolicy": [
            (1, 0, 2, 0, 1, date(2025, 6, 1)),
            (2, 3, 1, 11, 1),
            (3, 8, 1, 2, 1),
        ],
        "catalog_link": links(
            community2collection=[(1, 1), (1, 2)],
            collection2item=[(1, 1), (1, 2), (1, 3), (2, 2)],
            item2bundle=[(1, 1), (2, 2)],
            bundle2bitstream=[(1, 1), (2, 2)],
            epersongroup2eperson=[(1, 1)],
            subscription=[(2, 1), (1, 1), (1, 2)],
        ),
    }
    return write_tables(output_dir, **tables | changed)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_catalog(tmp_path_factory.mktemp("catalog"))


RELATION_HEADER = (
    "item_id,handle,dc_field,dc_value,item_title,owning_collection_name,submitter_email"
)
GRANT_A_ROW = f'2,{URL}1/2,dc.relation,"Grant A, part 1",,"Theses",'
GRANT_B_ROW = (
    f'1,{URL}1/1,dc.relation,Grant B,"On ""bees""","Funded Research","zoe@x.example"'
)

EXPECTED_CSV_LINES = {
    holdings.repository_stats: [
        "icount_1_bitstream_notembargo,icount_2_bitstream_embargo,icount_3_bitstream_total,"
        "icount_4_notbitstream_total,icount_7_total,for_year,icount_5_notbitstream_year,"
        "icount_6_bitstream_year,now,db_range",
        '1,1,2,0,2,"2024",0,1,"2025-01-20 00:00:00","All-Collections"',
    ],
    metadata.relation_report: [RELATION_HEADER, GRANT_B_ROW, GRANT_A_ROW],
    metadata.collection_relation_report: [RELATION_HEADER, GRANT_A_ROW, GRANT_B_ROW],
    metadata.collection_export: [
        "handle,identifiers,item_id,titles",
        f'"{URL}1/2","","2",""',
        ',"","3",""',
        f'"{URL}1/1","r2||r9","1","On ""bees"""',
    ],
    metadata.format_report: [
        "Name,Extensions,MIME Type,Support Level",
        'Text,"asc, txt",text/plain,Supported',
        ',"",a/b,Unrecognised',
    ],
    accounts.group_authorizations: [
        "policy_id,resource_id,resource_type,resource_name,action_name,group_name",
        '1,2,BITSTREAM,"<<Theses {Science}>>",READ,"Administrator"',
        '2,1,COLLECTION,"Funded Research {Science}",ADMIN,"Administrator"',
        '3,1,UNKNOWN_TYPE,,OBSOLETE (DELETE),"Administrator"',
    ],
    accounts.user_cleanup_report: [
        "email,can_log_in,netid,pw_hash,num_items,firstname,lastname,num_groups,num_subs,groups,"
        "subscriptions",
        'al@x.example,,,,0,,,0,1,"","Funded Research"',
        'zoe@x.example,f,z1,norm_pwh,1,Zoe,Ash,1,2,"Administrator","Funded Research||Theses"',
    ],
    accounts.subscription_report: [
        "sub_id,usr_id,email,firstname,lastname,can_log_in,coll_id,coll_hdl,coll_name",
        '3,2,al@x.example,Al,,,1,990001/2,"Funded Research"',
        '2,1,zoe@x.example,Zoe,Ash,f,1,990001/2,"Funded Research"',
        '1,1,zoe@x.example,Zoe,Ash,f,2,,"Theses"',
    ],
}

# For each report with a strict mode, input with a second value that makes a lookup ambiguous.
AMBIGUOUS_INPUTS = {
    metadata.relation_report: {"extra_metadata": [(2, 1, "dc.title", "Another")]},
    metadata.collection_relation_report: {
        "extra_metadata": [(3, 5, "dc.title", "Funded Research")],
        "named_resource": [(1, 3), (5, 3)],
    },
    metadata.collection_export: {
        "handle": [("990001/2", 3, 1), ("1/1", 2, 1), ("1/9", 2, 1)]
    },
    accounts.group_authorizations: {"extra_metadata": [(4, 1, "dc.title", "Arts")]},
    accounts.user_cleanup_report: {
        "extra_metadata": [(7, 1, "eperson.lastname", "Oak")]
    },
    accounts.subscription_report: {"extra_metadata": [(3, 2, "dc.title", None)]},
}


@pytest.mark.parametrize("report", EXPECTED_CSV_LINES)
def test_report_writes_expected_csv(spark, data_dir, tmp_path, report):
    report(spark, data_dir, out=str(tmp_path / "out"))
    assert read_part_files(tmp_path / "out").splitlines() == EXPECTED_CSV_LINES[report]


@pytest.mark.parametrize("report", AMBIGUOUS_INPUTS)
def test_strict_mode_fails_only_when_ambiguous_key_is_referenced(
    spark, tmp_path, report
):
    unused_metadata = [(2, 77, "dc.title", "One"), (2, 77, "dc.title", "Two")]
    assert (
        report(
            spark, write_catalog(tmp_path / "unused", unused_metadata), strict=True
        ).count()
        > 0
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="Ambiguous lookup"):
        report(
            spark,
            write_catalog(tmp_path / "used", **AMBIGUOUS_INPUTS[report]),
            strict=True,
        )


@pytest.mark.parametrize(
    "report", [accounts.group_authorizations, accounts.subscription_report]
)
def test_legacy_layout_produces_same_csv(spark, tmp_path, report):
    data_dir = write_catalog(
        tmp_path / "legacy",
        registry_entry=make_registry_rows()[:1],
        metadatavalue=values(*(row for row in METADATA if row[0] == 2)),
        named_resource=[
            (resource_id, resource_type, text)
            for resource_type, resource_id, _, text in METADATA
            if resource_type not in (2, 7)
        ],
        eperson=[
            (1, "zoe@x.example", False, None, None, "Zoe", "Ash"),
            (2, "al@x.example", None, None, None, "Al"),
        ],
    )
    report(spark, data_dir, layout=Layout.LEGACY, out=str(tmp_path / "out"))
    assert read_part_files(tmp_path / "out").splitlines() == EXPECTED_CSV_LINES[report]


def test_null_can_log_in_is_treated_as_enabled(spark, data_dir):
    enabled_df = accounts.user_cleanup_report(spark, data_dir, only_can_log_in=True)
    assert collect_sorted_rows(enabled_df, "email", "can_log_in") == [
        ("al@x.example", None)
    ]


def test_resource_name_uses_min_full_label_not_min_community_name(spark, tmp_path):
    data_dir = write_catalog(
        tmp_path,
        [(4, 2, "dc.title", "Sciences")],
        named_resource=[(1, 4), (2, 4), (1, 3)],
        catalog_link=links(community2collection=[(1, 1), (2, 1)]),
    )
    labels_df = accounts.resource_names(spark, data_dir).dropna()
    assert collect_sorted_rows(labels_df) == [(3, 1, "Funded Research {Sciences}")]


def test_shared_bundle_uses_min_label_across_complete_ancestor_paths(
    scattered, tmp_path
):
    titles = {3: "A", 4: "A {Science} 2", 5: None}
    resources = [(0, 1), (0, 1), (0, 2), (0, None), (1, 1), (1, 3), (2, 6)]
    data_dir = write_catalog(
        tmp_path,
        [
            (3, collection_id, "dc.title", title)
            for collection_id, title in titles.items()
        ],
        named_resource=[(1, 4), (3, 3), (4, 3), (5, 3)],
        item=[
            (n, 1, True, False, collection_id)
            for n, collection_id in [(3, 3), (4, 4), (5, 5), (6, None)] * 2
        ],
        catalog_link=links(
            community2collection=[(1, 3), (1, 4), (1, 5), (1, None)],
            item2bundle=[
                (3, 1),
                (4, 1),
                (5, 1),
                (5, 2),
                (6, 2),
                (3, 3),
                (3, None),
                (None, 2),
            ],
            bundle2bitstream=[
                (1, 1),
                (1, 1),
                (2, 1),
                (3, 1),
                (2, 2),
                (None, 2),
                (1, None),
            ],
        ),
        resourcepolicy=[(n, *resource) for n, resource in enumerate(resources)],
    )
    min_label = "<<A {Science} 2 {Science}>>"
    assert collect_sorted_rows(accounts.resource_names(scattered, data_dir)) == [
        (0, 1, min_label),
        (0, 2, None),
        (1, 1, min_label),
        (1, 3, "<<A {Science}>>"),
        (2, 6, None),
    ]


def test_collection_label_is_not_shuffled_per_owned_resource(scattered, tmp_path):
    title = "0" + random.Random(1).randbytes(50_000).hex()
    ids = range(40)
    pairs = list(zip(ids, ids))
    data_dir = write_catalog(
        tmp_path,
        [(3, 1, "dc.title", title)],
        item=[(n, 1, True, False, 1) for n in ids],
        catalog_link=links(
            community2collection=[(1, 1)], item2bundle=pairs, bundle2bitstream=pairs
        ),
        resourcepolicy=[(n, 0, n) for n in ids],
    )
    with finished_stages(scattered) as stages:
        actual = collect_sorted_rows(accounts.resource_names(scattered, data_dir))
    assert actual == [(0, n, f"<<{title} {{Science}}>>") for n in ids]
    assert sum(stage.shuffleWriteBytes() for stage in stages) < len(ids) * len(title)


def test_as_of_date_determines_embargo_status_and_default_year(spark, data_dir):
    stats = holdings.repository_stats(
        spark, data_dir, as_of=datetime(2025, 6, 1, 8, 30)
    ).first()
    assert tuple(stats) == (
        2,
        0,
        2,
        0,
        2,
        "2025",
        0,
        0,
        "2025-06-01 08:30:00",
        "All-Collections",
    )


def test_unknown_collection_returns_zero_counts(spark, data_dir):
    stats = holdings.repository_stats(spark, data_dir, collection_handle="1/1").first()
    assert (stats.icount_7_total, stats.db_range) == (0, "Collection-Handle-1/1-Only")


def test_published_items_include_owned_but_not_mapped_items(spark, data_dir):
    owned_df = holdings.published_items(
        spark, data_dir, collection_handle="990001/2", url_prefix="x:"
    )
    assert collect_sorted_rows(owned_df) == [(1, 1, "1/1", "x:1/1")]
    members_df = holdings.collection_items(
        spark, data_dir, collection_name="Funded Research", keep_withdrawn=True
    )
    assert collect_sorted_rows(members_df, "item_id", "is_mapped") == [
        (1, False),
        (2, True),
        (3, False),
    ]


def test_year_filter_matches_only_earliest_accession(spark, data_dir):
    assert collect_sorted_rows(
        holdings.accession_years(spark, data_dir, year="2024")
    ) == [(1, "2024")]


def test_two_part_field_name_matches_only_unqualified_field(spark, data_dir, tmp_path):
    metadata.metadata_field_report(
        spark, data_dir, field="dc.relation", out=str(tmp_path / "out")
    )
    assert read_part_files(tmp_path / "out").splitlines() == [
        "handle,field_name,field_value",
        '1/2,dc.relation,"Grant A, part 1"',
        "1/1,dc.relation,Grant B",
    ]
    uris_df = metadata.relation_report(spark, data_dir, uri=True)
    assert collect_sorted_rows(uris_df, "dc_field", "item_id") == [
        ("dc.relation.uri", 1)
    ]


@pytest.mark.parametrize("field", ["title", "dc.a.b.c", "dc..uri", ""])
def test_malformed_field_names_are_rejected(spark, data_dir, field):
    with pytest.raises(ValueError, match="schema.element"):
        metadata.field_values(spark, data_dir, field=field)


@pytest.mark.parametrize("max_inline_fields", [10_000, 2])
def test_concatenates_field_values_with_or_without_inlined_registry(
    spark, data_dir, max_inline_fields
):
    catalog = open_catalog(spark, data_dir)
    catalog.max_inline_fields = max_inline_fields
    fields = {"ids": "*.identifier", "grants": "dc.relation", "none": "dc.unregistered"}
    items_df = catalog.existing(ResourceType.ITEM)
    assert collect_sorted_rows(
        attach_concatenated_values(items_df, catalog, ResourceType.ITEM, fields, "; ")
    ) == [
        (1, "r2; r9", "Grant B", ""),
        (2, "", "Grant A, part 1", ""),
        (3, "", "", ""),
    ]


def test_dangling_foreign_keys_are_quarantined(spark, data_dir, tmp_path):
    curation.catalog_integrity_audit(spark, data_dir, out=str(tmp_path))
    quarantine_df = Store(spark, str(tmp_path), [QUARANTINE]).current().read(QUARANTINE)
    assert collect_sorted_rows(quarantine_df.where("target_table <> 'bundle'")) == [
        ("item", "2", "submitter_id", "eperson", 9),
        ("resourcepolicy", "3", "resource_id", "unknown", 1),
    ]


def test_backload_merge_upserts_records_and_retains_unmatched_rows(spark, tmp_path):
    def run_merge(name, *identifiers):
        extra_metadata = [
            (2, item_id, "dc.identifier", text) for item_id, text in identifiers
        ]
        catalog_dir = write_catalog(tmp_path / name, extra_metadata)
        merged_df = metadata.handle_backload_merge(
            spark, catalog_dir, out=str(tmp_path / "register")
        )
        return {
            row.identifier: (row.item_id, row.outcome) for row in merged_df.collect()
        }

    run_merge("first", (1, "gone"), (1, " "))
    assert run_merge("second", (2, "r2"), (2, "new")) == {
        "gone": (1, "kept"),
        "new": (2, "inserted"),
        "r2": (2, "updated"),
        "r9": (1, "unchanged"),
    }
    rerun = run_merge("second", (2, "r2"), (2, "new"))
    assert (len(rerun), rerun["new"], rerun["r2"]) == (
        4,
        (2, "unchanged"),
        (2, "unchanged"),
    )
