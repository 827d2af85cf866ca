"""Document operators against plain Python versions on a small corpus."""

from __future__ import annotations

import re
from itertools import combinations

import pytest

from carestar.llm import decontamination, license_notices, near_duplicates, repeated_passages, sharding
from carestar.llm.components import connected_components
from tests.llm.corpus import LOWER, documents, plain, rows_by_id, spaced, table, words

@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    return documents()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return table(spark, texts)


def test_components_of_a_shuffled_path_a_star_and_repeated_links(spark):
    path = [(x * 7919) % 3001 for x in range(3001)]
    links = [*zip(path, path[1:]), *((5000, x) for x in range(5001, 5100)), (6001, 6000), (6000, 6001)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {x: 0 for x in path} | {x: 5000 for x in range(5000, 5100)} | {6000: 6000, 6001: 6000}


def test_near_duplicates_equal_brute_force(docs, texts):
    sets = {}
    for k, text in texts.items():
        w = spaced((text or "").translate(LOWER))
        n = min(5, len(w))
        sets[k] = {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if w else set()
    root = {k: k for k in texts}
    changed = True
    links = [(a, b) for a, b in combinations(texts, 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != root[b]
            root[a] = root[b] = low
    found = rows_by_id(near_duplicates.near_duplicate_components(docs))
    assert {k: (r.n_shingles, r.component_id, r.kept) for k, r in found.items()} == {
        k: (len(sets[k]), root[k], root[k] == k) for k in texts}


def test_large_group_of_edited_copies_is_one_component(spark):
    import random
    rng = random.Random(5)
    base, texts = words(rng, 150), {}
    for k in range(450):
        own = list(base)
        own[rng.randrange(150)] = own[rng.randrange(150)] = f"changed{k}"
        texts[k] = " ".join(own)
    found = rows_by_id(near_duplicates.near_duplicate_components(table(spark, texts)))
    assert {r.component_id for r in found.values()} == {0}


def test_near_duplicates_need_few_jobs(spark):
    """The driver keeps a record of every job's tasks."""
    import random
    rng = random.Random(6)
    base = words(rng, 60)
    texts = {k: " ".join([*base[:60 - k % 20], *words(rng, k % 20)]) for k in range(120)}
    spark.sparkContext.setJobGroup("near duplicates", "count the jobs")
    near_duplicates.near_duplicate_components(table(spark, texts)).collect()
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("near duplicates")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(jobs) <= 100, len(jobs)


def test_repeated_passages_equal_brute_force(docs, texts):
    first: dict[tuple, int] = {}
    split = {k: spaced(t) for k, t in texts.items()}
    for k in sorted(split):
        for i in range(len(split[k]) - 49):
            first.setdefault(tuple(split[k][i:i + 50]), k)
    expected = {}
    for k, w in split.items():
        gone = {j for i in range(len(w) - 49) if first[tuple(w[i:i + 50])] < k for j in range(i, i + 50)}
        expected[k] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    found = rows_by_id(repeated_passages.remove_repeated_passages(docs, carry=("lang", "words")))
    assert {k: (r.n_words, r.n_removed, r.kept_text) for k, r in found.items()} == expected
    assert all(r["row"]["words"] == k for k, r in found.items())


def benchmark_rows(texts: dict[int, str | None]) -> list[tuple[str | None, str | None]]:
    inside = plain(texts[5])
    return [("b1", " ".join(inside[4:19])), ("b2", "x y " + " ".join(inside[10:20]) + "!"), ("b3", "One, two three?"),
            ("b3", "One, two three?"), ("b4", "two"), ("b5", None), ("b6", ""), ("b7", " ".join(plain(texts[9])[:9] + ["no"])),
            (None, " ".join(inside)), ("b8", "same same same same same same same same same same same")]


@pytest.mark.parametrize("broadcast_windows", [decontamination.BROADCAST_WINDOWS, 0])
def test_contamination_equals_brute_force(spark, docs, texts, monkeypatch, broadcast_windows):
    monkeypatch.setattr(decontamination, "BROADCAST_WINDOWS", broadcast_windows)
    items = benchmark_rows(texts)
    windows: dict[tuple, set[str]] = {}
    for item, text in items:
        w = plain(text)
        n = min(10, len(w))
        for i in range(len(w) - n + 1 if w and item else 0):
            windows.setdefault(tuple(w[i:i + n]), set()).add(item)
    expected = {}
    for k, text in texts.items():
        w, hit, held = plain(text), set(), set()
        for n in {len(x) for x in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in windows:
                    hit |= set(range(i, i + n))
                    held |= windows[tuple(w[i:i + n])]
        expected[k] = (len(w), len(hit), len(held), sorted(held), bool(hit))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = rows_by_id(decontamination.contamination(docs, benchmark))
    assert {k: (r.n_words, r.n_hit, r.n_items, r.item_ids, r.contaminated) for k, r in found.items()} == expected


def test_license_phrases_and_reworded_notices(spark):
    texts = {1: "Released under the MIT License. Code under the mit-license", 2: "Apache License, Version 2.0\nCC BY-NC 4.0",
             3: None, 4: "", 5: "This work is licensed under the GNU General Public License, version 3.",
             6: "This work is licensed under a GNU general public license version 3", 7: "mit under the license",
             8: "under the mit license " * 3, 9: "a general work of the public"}
    found = rows_by_id(license_notices.license_notices(table(spark, texts)))
    got = {k: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for k, r in found.items()}
    assert got == {
        1: (10, 2, 1, 6, "mit", "mit"), 2: (10, 2, 0, 5, "apache-2,cc-by-nc", "apache-2,cc-by-nc"),
        3: (0, 0, None, None, "", ""), 4: (0, 0, None, None, "", ""), 5: (12, 0, None, None, "", "gpl-3"),
        6: (12, 0, None, None, "", "gpl-3"), 7: (4, 0, None, None, "", "mit"), 8: (12, 3, 0, 8, "mit", "mit"),
        9: (6, 0, None, None, "", "")}
    assert found[8].score == 1 and 0.8 <= found[6].score < 1 and found[9].score == 0 and found[7].score == 0.8


def test_notices_are_told_apart_by_the_name_of_the_license(spark):
    expected = {
        "Released under the BSD License": "bsd", "Licensed under CC BY 4.0": "cc-by", "Licensed under CC BY-SA 4.0": "cc-by-sa",
        "This work is licensed under the GNU General Public License, version 2.": "gpl-2",
        "Licensed under the GNU Lesser General Public License, version 3.": "lgpl", "Released under the house license": "",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions:": "mit",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:": "bsd"}
    found = rows_by_id(license_notices.license_notices(table(spark, dict(enumerate(expected)))))
    assert {text: found[k].labels for k, text in enumerate(expected)} == expected


def test_notices_wrapped_over_lines(spark):
    texts = {1: "This work is licensed under the GNU General\nPublic License, version 3.",
             2: "# Licensed under the\n# Mozilla Public\n# License", 3: "all rights\n\nreserved",
             4: "all rights\n" + "one more line\n" * 20 + "reserved"}
    found = rows_by_id(license_notices.license_notices(table(spark, texts)))
    assert {k: r.labels for k, r in found.items()} == {1: "gpl-3", 2: "mpl", 3: "", 4: ""}


def test_template_blocks_equal_full_comparison(docs, texts):
    templates = {"a": " ".join(dict.fromkeys(plain(texts[2])[:12])), "b": "same", "c": "one two three four five"}
    expected = set()
    for k, text in texts.items():
        for block in re.split(license_notices.BETWEEN_BLOCKS, text or ""):
            for label, template in templates.items():
                own = set(template.split())
                if len(own & set(plain(block))) >= 0.6 * len(own) - 1e-9:
                    expected.add((k, label))
    found = license_notices.blocks_like_templates(docs, templates, 0.6)
    assert {(r.doc_id, r.label) for r in found.collect()} == expected


def test_shards_are_balanced_gapless_and_move_little(spark):
    rows = spark.createDataFrame([(k if k % 3 else None, f"t{k}") for k in range(5000)], "doc_id long, shard_name string")
    placed = sharding.assign_shards(rows, "doc_id", shards=7).collect()
    slots: dict[int, list[int]] = {}
    for r in placed:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(placed) == 5000 and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())

    keyed = spark.range(6000).withColumnRenamed("id", "doc_id")
    before, after = (rows_by_id(sharding.assign_shards(keyed, "doc_id", shards=n, headroom=0.1)) for n in (10, 11))
    moved = sum(before[k].shard != after[k].shard for k in before)
    assert moved < 0.35 * 6000  # a modulo of the hash would move ten elevenths


def test_empty_tables(spark, docs):
    none = docs.where("false")
    benchmark = spark.createDataFrame([], "item_id string, text string")
    for result in (near_duplicates.near_duplicate_components(none), repeated_passages.remove_repeated_passages(none),
                   decontamination.contamination(none, benchmark), license_notices.license_notices(none),
                   sharding.assign_shards(none.select("doc_id"), "doc_id")):
        assert result.count() == 0
    assert not decontamination.contamination(docs, benchmark).where("contaminated").count()


def test_words_that_are_no_license_names(spark):
    # Made-up notices.
    expected = {"It was released under the MIT Press imprint.": "", "It was released under the BSD rules and license.": "",
                "This is released under an MIT license.": "mit", "Released under the BSD 3-Clause license.": "bsd",
                "Licensed under the GNU General Public License, v. 3.": "gpl-3"}
    found = rows_by_id(license_notices.license_notices(table(spark, dict(enumerate(expected)))))
    assert [found[k].labels for k in range(len(expected))] == list(expected.values())
