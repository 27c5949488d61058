from __future__ import annotations

import pytest

from starmart.session import BLOCK_SIZE_SETTING, small_broadcast_blocks


def block_size(spark):
    return spark.sparkContext.getConf().get(BLOCK_SIZE_SETTING)


def test_block_size_resets_only_when_outermost_context_exits_even_on_error(spark):
    with pytest.raises(InterruptedError), small_broadcast_blocks(spark):
        with small_broadcast_blocks(spark):
            assert block_size(spark) == "128k"
        assert block_size(spark) == "128k"
        raise InterruptedError
    assert block_size(spark) is None


def test_preserves_user_configured_block_size(spark):
    conf = spark._jsc.sc().conf().set(BLOCK_SIZE_SETTING, "2m")
    try:
        with small_broadcast_blocks(spark):
            assert block_size(spark) == "2m"
        assert block_size(spark) == "2m"
    finally:
        conf.remove(BLOCK_SIZE_SETTING)
