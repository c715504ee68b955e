"""Source reading helpers that need no running database."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import types as T

from rosterline.schemas import SCHEMAS
from rosterline.sources.io import SchemaMismatch, as_declared, check_schema, split_column


def test_jdbc_reads_split_on_the_person_or_table_key():
    assert split_column("ofndr_loc_hist") == "ofndr_num"
    assert split_column("body_loc_cd") == "body_loc_cd"
    assert split_column("not_a_source_table") is None


def test_schema_check_rejects_missing_renamed_and_retyped_columns():
    declared = SCHEMAS["prsn_rlse"]
    check_schema("prsn_rlse", declared)
    with pytest.raises(SchemaMismatch):
        check_schema("prsn_rlse", T.StructType(declared.fields[:2]))
    renamed = T.StructType([*declared.fields[:2], T.StructField("release_time", T.StringType())])
    with pytest.raises(SchemaMismatch):
        check_schema("prsn_rlse", renamed)
    retyped = T.StructType([*declared.fields[:2], T.StructField("rlse_tm", T.IntegerType())])
    with pytest.raises(SchemaMismatch):
        check_schema("prsn_rlse", retyped)


def test_load_times_with_or_without_zone_are_accepted():
    hist = SCHEMAS["ofndr_loc_hist"]
    ntz = T.StructType([*hist.fields[:4], T.StructField("updt_ts", T.TimestampNTZType())])
    check_schema("ofndr_loc_hist", ntz)


def test_tables_from_a_database_must_fit_their_declared_schema(spark):
    good = spark.createDataFrame([("1", None, Decimal(7))], "RLSE_TM string, RLSE_DT date, OFNDR_NUM decimal(10,0)")
    assert as_declared(good, "PRSN_RLSE").schema == SCHEMAS["prsn_rlse"] and as_declared(good, "prsn_rlse").first().ofndr_num == 7
    for columns in ("rlse_tm string, rlse_dt date, ofndr_num double", "rlse_tm string, rlse_dt string, ofndr_num long",
                    "rlse_dt date, ofndr_num long", "rlse_tm string, rlse_dt date, ofndr_num long, entered date"):
        with pytest.raises(SchemaMismatch):
            as_declared(spark.createDataFrame([], columns), "prsn_rlse")
