"""Round trips through files and the catalog."""

from __future__ import annotations

import pytest

from lumberyard.plans import members
from lumberyard.sources import catalog
from lumberyard.session import new_run_dir


def test_publish_keeps_existing_table(spark, sf_dir):
    catalog.drop_table(spark, members.WAREHOUSE, "members")
    first = members.publish_table(spark, sf_dir).count()
    assert catalog.table_exists(spark, members.WAREHOUSE, "members")
    assert "members" in catalog.list_tables(spark, members.WAREHOUSE)
    spark.createDataFrame([(1, "x", 1)], members.MEMBER_SCHEMA).write.mode("ignore") \
        .saveAsTable(f"{members.WAREHOUSE}.members")
    assert spark.table(f"{members.WAREHOUSE}.members").count() == first
    catalog.drop_table(spark, members.WAREHOUSE, "members")
    catalog.drop_table(spark, members.WAREHOUSE, "members")
    assert not catalog.table_exists(spark, members.WAREHOUSE, "members")


def test_text_sink_refuses_existing_target(spark, sf_dir):
    target = new_run_dir(spark, "sink")
    members.text_sink(spark, sf_dir, target)
    with pytest.raises(Exception):
        members.text_sink(spark, sf_dir, target)


def test_export_keeps_null_and_empty_names_apart(spark, tmp_path):
    from lumberyard.sources import files
    df = spark.createDataFrame([(1, None, 3), (2, "", None), (3, 'a\t"b"', 4), (4, "\\", 5)],
                               members.MEMBER_SCHEMA)
    path = str(tmp_path / "export")
    files.export_tsv_snappy(df, path)
    files.export_tsv_snappy(df, path)
    back = sorted(files.reload_tsv(spark, path, members.MEMBER_SCHEMA).collect())
    assert back == sorted(df.collect())
