"""Planning and audit parameters: slicing, modes and rejected arguments."""

from __future__ import annotations

import pytest

from pkgtrace.jobs import core


def test_audit_slice_is_one_based(spark, small):
    full = core.audit(spark, small).orderBy("input_index").collect()
    part = core.audit(spark, small, start=3, limit=2).orderBy("input_index").collect()
    assert [r.input_index for r in part] == [1, 2]
    assert [(r.ecosystem, r.name, r.version) for r in part] == [(r.ecosystem, r.name, r.version) for r in full[2:4]]
    with pytest.raises(ValueError):
        core.audit(spark, small, start=0)
