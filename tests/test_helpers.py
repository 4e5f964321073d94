"""Driver-side helpers that need no Spark job."""

from __future__ import annotations

import pytest

from recenseo.plans.model import as_code_text
from recenseo.sources.csv import pick_separator


def test_pick_separator():
    assert pick_separator("CD_setor;V01006;V01007") == ";"
    assert pick_separator("a,b,c") == ","
    assert pick_separator("a\tb") == "\t"
    assert pick_separator("single") == ","
    assert pick_separator('"a;b",c,d') == ","


def test_municipality_codes_are_text():
    assert as_code_text(3106200) == "3106200"
    assert as_code_text("03106200") == "03106200"
    with pytest.raises(TypeError):
        as_code_text(3106200.0)
    with pytest.raises(TypeError):
        as_code_text(True)
