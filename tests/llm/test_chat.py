"""Exact round-trip tests for chat formatting. All conversations are synthetic."""

import random

import pytest

from coterie.llm.chat import ChatTemplate

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


@pytest.mark.parametrize("reserved", ["x", "<s>x", "<s>", "a\\b", "a<b"])
def test_rejects_ambiguous_templates(reserved):
    with pytest.raises(ValueError):
        ChatTemplate(reserved=(reserved,))
