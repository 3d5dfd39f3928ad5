"""Session settings that follow the size of the visit log."""

from tests.fixtures import golden_tables, write_tables
from tripscope import session
from tripscope.plans.segmentation import Segmentation


def test_partitions_grow_with_the_log(spark, scratch, monkeypatch):
    root = write_tables(spark, scratch, golden_tables())
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        Segmentation.from_path(spark, root)
        assert spark.conf.get("spark.sql.shuffle.partitions") == before
        monkeypatch.setattr(session, "LOG_BYTES_PER_PARTITION", 100)
        Segmentation.from_path(spark, root)
        assert int(spark.conf.get("spark.sql.shuffle.partitions")) > int(before)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
