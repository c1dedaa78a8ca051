"""Tests for clustering texts into families. All languages, lines and edits are synthetic."""

import random
from fractions import Fraction

import numpy as np
import pytest

from tests.llm.support import generate_line
from tidewater.llm.families import fit_families

ALPHABETS = ["abcde", "defgh", "αβγδε", "一二三𠀀"]


def generate_lines(length, count):
    return [
        generate_line(alphabet, length, seed=length + n)
        for alphabet in ALPHABETS
        for n in range(count)
    ]


def test_assigns_each_language_to_a_distinct_family():
    families = fit_families(generate_lines(200, 100), Fraction(1, 5))
    lines = generate_lines(700, 30)
    bitmasks = families.of(lines)
    assert sorted(
        np.unique(language_masks).tolist() for language_masks in bitmasks.reshape(4, -1)
    ) == [[1], [2], [4], [8]]
    assert bitmasks.tolist() == [families.of([line])[0] for line in lines]


@pytest.mark.parametrize("share", [Fraction(1, 20), Fraction(1, 5), Fraction(3, 10)])
@pytest.mark.parametrize("length", [5, 20, 100, 1000])
def test_texts_at_max_edit_distance_share_a_family(share, length):
    rng = random.Random(length)
    num_edits = int(length * share)
    texts = []
    edited_texts = []
    for seed in range(600):
        first_alphabet, second_alphabet = rng.sample([*ALPHABETS, "0123456789"], 2)
        split_index = rng.randint(0, length)
        step = rng.randint(1, 3)
        texts.append(
            generate_line(first_alphabet, split_index, seed)
            + generate_line(second_alphabet, length - split_index, seed)
        )
        characters = list(texts[-1])
        edit_type = rng.choice("ssdi")
        for index in range(0, num_edits * step, step):
            new_char = rng.choice(second_alphabet)
            characters[index] = {
                "s": new_char,
                "d": "",
                "i": characters[index] + new_char,
            }[edit_type]
        edited_texts.append("".join(characters))
    families = fit_families(generate_lines(200, 100), share)
    assert len(families.ceded) > 1
    assert (families.of(texts) & families.of(edited_texts)).all()


@pytest.mark.parametrize(
    ("count", "share"),
    [(0, Fraction(1, 5)), (100, Fraction(1, 3)), (100, Fraction(3, 5))],
)
def test_falls_back_to_one_family_when_sample_is_empty_or_edits_can_change_all_trigrams(
    count, share
):
    assert set(
        fit_families(generate_lines(200, count), share).of(generate_lines(50, 3))
    ) == {1}
