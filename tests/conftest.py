from tests.fixtures import data_dir, odd_dir, small_dir, spark, tiny_group_limit

__all__ = ["data_dir", "odd_dir", "small_dir", "spark", "tiny_group_limit"]
