"""Tables that jobs write, read back by value."""

import pytest
from stockflow.sources.tables import read_table


def test_a_column_missing_after_a_rewrite_is_noticed(spark, small_dir, tmp_path):
    products = read_table(spark, small_dir, "products")
    products.write.parquet(f"{tmp_path}/products.parquet")
    assert read_table(spark, str(tmp_path), "products").count() == products.count()
    products.drop("cost").write.mode("overwrite").parquet(f"{tmp_path}/products.parquet")
    with pytest.raises(ValueError, match="cost"):
        read_table(spark, str(tmp_path), "products")
