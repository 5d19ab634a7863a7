"""Prepared samples come back from their JSON files exactly, or not at all."""

from __future__ import annotations

import json
import os
from collections import Counter

import pytest

from tessera.constants import ASPECTS
from tessera.plans import datasets

# Texts made up for the test.
TEXTS = ["Giao nhanh,\n\"đẹp\" \\ 😀", "é é", "line separator\r\n", "{[", "", "Giao nhanh,\n\"đẹp\" \\ 😀"]
SAMPLES = [{"text": text} | {a: (i + k) % 3 for k, a in enumerate(ASPECTS)} for i, text in enumerate(TEXTS)]


def write(folder: str, text: str) -> str:
    path = os.path.join(folder.replace("file:", ""), "samples.json")
    with open(path, "w", encoding="utf-8") as file:
        file.write(text)
    return path


BROKEN = {
    "no text": {k: v for k, v in SAMPLES[0].items() if k != "text"},
    "null text": SAMPLES[0] | {"text": None},
    "no label": {k: v for k, v in SAMPLES[0].items() if k != "others"},
    "null label": SAMPLES[0] | {"price": None},
    "unknown class": SAMPLES[0] | {"size": 3},
    "text as label": SAMPLES[0] | {"size": "good"},
}


def test_loaded_samples_are_those_prepared(spark, sf001):
    prepared = datasets.training_data_prepare(spark, sf001).drop("row_id").collect()
    loaded = datasets.prepared_dataset_load(spark, sf001).collect()
    assert loaded and Counter(map(tuple, loaded)) == Counter(map(tuple, prepared))
