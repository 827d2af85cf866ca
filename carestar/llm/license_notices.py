"""License notices in documents: fixed phrases, and notices reworded a little.

Reworded notices come from an exact set-similarity join of text blocks with
notice templates.  Words are ordered by their frequency in the corpus, rarest
first.  A block that holds enough of a template must hold one of the
template's first few words (prefix filter), enough template words at all
(length filter) and enough of them from the matching word on (positional
filter); the remaining pairs are counted in full.  Similar notices differ in the
name of the license, so a pair also needs that name near its words.  All steps are SQL
expressions, so the templates may grow without Python in the path.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.llm.plain_words import plain_words

#: Label of each phrase that names a license by itself.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


class Notice(NamedTuple):
    """A usual wording of a notice.  Phrases in ``names`` tell the license from
    others with a similar notice, so all of them must stand near each other."""
    label: str
    text: str
    names: tuple[str, ...]


#: Sentences of notices and license texts, as plain words.
NOTICES = [
    Notice("mit", "released under the mit license", ("mit", "license")),
    Notice("mit", "spdx license identifier mit", ("identifier mit",)),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
           "associated documentation files the software to deal in the software without restriction including without "
           "limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the "
           "software", ("hereby granted", "sublicense")),
    Notice("isc", "released under the isc license", ("isc", "license")),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is "
           "hereby granted provided that the above copyright notice and this permission notice appear in all copies",
           ("hereby granted", "without fee")),
    Notice("bsd", "released under the bsd license", ("bsd license",)),
    *[Notice("bsd", f"released under the bsd {kind} license", (f"bsd {kind}",)) for kind in ("2 clause", "3 clause", "style")],
    Notice("bsd", "spdx license identifier bsd 3 clause", ("identifier bsd",)),
    Notice("bsd", "use of this source code is governed by a bsd style license", ("bsd",)),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
           "provided that the following conditions are met", ("redistribution and use", "binary forms")),
    Notice("apache-2", "licensed under the apache license version 2 0", ("apache", "2")),
    Notice("apache-2", "licensed under apache license 2 0", ("apache", "2 0")),
    Notice("apache-2", "spdx license identifier apache 2 0", ("identifier apache 2",)),
    Notice("mpl", "licensed under the mozilla public license", ("mozilla public",)),
    Notice("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0", ("mozilla public",)),
    Notice("mpl", "the contents of this file are subject to the mozilla public license version", ("mozilla public",)),
    *[notice for v in "23" for notice in (
        Notice(f"gpl-{v}", f"this work is licensed under the gnu general public license version {v}",
               ("gnu general public", f"version {v}")),
        Notice(f"gpl-{v}", f"licensed under the gnu general public license version {v}",
               ("gnu general public", f"version {v}")),
        Notice(f"gpl-{v}", f"licensed under the gnu general public license v{v}", ("gnu general public", f"v{v}")),
        Notice(f"gpl-{v}", f"licensed under the gnu general public license v {v}", ("gnu general public", f"v {v}")),
        Notice(f"gpl-{v}", f"under gpl version {v}", ("gpl", f"version {v}")),
        Notice(f"gpl-{v}", f"under gpl v{v}", (f"gpl v{v}",)),
        Notice(f"gpl-{v}", f"under gplv{v}", (f"gplv{v}",)),
        Notice(f"gpl-{v}", f"spdx license identifier gpl {v} 0", (f"identifier gpl {v}",)))],
    Notice("lgpl", "licensed under the gnu lesser general public license", ("lesser general public",)),
    Notice("agpl", "licensed under the gnu affero general public license", ("affero general public",)),
    *[notice for v in "234" for notice in (
        Notice("cc-by", f"licensed under cc by {v} 0", (f"cc by {v}",)),
        Notice("cc-by", f"licensed under a creative commons attribution {v} 0 license", (f"commons attribution {v}",)))],
    Notice("cc-by", "licensed under a creative commons attribution license", ("commons attribution license",)),
    *[notice for label, code, name in (
        ("cc-by-sa", "sa", "sharealike"), ("cc-by-nc", "nc", "noncommercial"), ("cc-by-nd", "nd", "noderivatives"))
      for notice in (
        Notice(label, f"licensed under cc by {code} 4 0", (f"by {code}",)),
        Notice(label, f"licensed under a creative commons attribution {name} license", (f"attribution {name}",)))],
    Notice("cc0", "released under cc0", ("cc0",)),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", ("unencumbered",)),
    Notice("all-rights-reserved", "all rights reserved", ("reserved",)),
]
#: Share of a template's words that a block must hold.
CONTAINMENT = 0.8
#: A block is a sentence or a paragraph, over as many lines as it takes.  Lines
#: with only the marks of a comment are blank.  The "v." of a version ends no sentence.
BETWEEN_BLOCKS = r"\n[ \t\r*#/;%-]*\n|(?<=[.!?])(?<!\b[vV]\.)\s"
#: The words of a notice lie at most its own length and so many words from its name.
OTHER_WORDS = 10


def _places(phrase: str) -> Column:
    """Indexes of the words at which the phrase starts."""
    first, *rest = phrase.split()
    same = " AND ".join([f"word = '{first}'", *(f"get(words, i + {j}) = '{w}'" for j, w in enumerate(rest, 1))])
    return F.expr(f"filter(transform(words, (word, i) -> if({same}, i, -1)), i -> i >= 0)")


def phrase_places(docs: DataFrame, phrases: dict[str, str]) -> DataFrame:
    """doc_id, n_words, and where the phrases stand in each document."""
    labelled = [(f"places_{k}", phrase, label) for k, (phrase, label) in enumerate(phrases.items())]
    found = docs.select("doc_id", plain_words("text").alias("words")).select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        *[_places(phrase).alias(name) for name, phrase, _ in labelled])
    labels = F.array(*[F.when(F.size(name) > 0, F.lit(label)) for name, _, label in labelled])
    return (found.withColumn("places", F.concat(*[name for name, _, _ in labelled]))
            .select("doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
                    F.array_min("places").cast("long").alias("first_word"),
                    F.array_max("places").cast("long").alias("last_word"),
                    F.array_distinct(F.array_compact(labels)).alias("base_labels")))


def blocks_like_templates(docs: DataFrame, templates: dict[str, str],
                          containment: float = CONTAINMENT) -> DataFrame:
    """(doc_id, label, share, block) for each block that holds at least the
    share ``containment`` of a template's distinct words."""
    sets = {label: set(text.split()) for label, text in templates.items()}
    vocabulary = sorted(set().union(*sets.values()))
    words = docs.select(F.explode_outer(F.filter(plain_words("text"), lambda w: w.isin(vocabulary))).alias("word"))
    seen = {row.word: row["count"] for row in words.groupBy("word").count().collect()}
    order = sorted(vocabulary, key=lambda w: (seen.get(w, 0), w))
    rows = []
    for label, own in sets.items():
        ranked = [w for w in order if w in own]
        need = math.ceil(containment * len(ranked) - 1e-9)
        rows += [(w, label, ranked, need) for w in ranked[:len(ranked) - need + 1]]
    index = docs.sparkSession.createDataFrame(
        rows, "word string, label string, template array<string>, need int")
    ranks = F.create_map(*[F.lit(x) for k, w in enumerate(order) for x in (w, k)])
    blocks = docs.select("doc_id", F.explode_outer(F.split("text", BETWEEN_BLOCKS)).alias("block"))
    held = (blocks.select("doc_id", "block", F.filter(plain_words("block"), lambda w: w.isin(vocabulary)).alias("held"))
            .where(F.size("held") >= min(r[3] for r in rows))
            .select("doc_id", "block", F.array_sort(F.transform(
                F.array_distinct("held"), lambda w: F.struct(ranks[w].alias("rank"), w.alias("word")))).alias("held")))
    pairs = (held.select("doc_id", "block", F.col("held.word").alias("held"), F.posexplode_outer("held.word").alias("at", "word"))
             .join(F.broadcast(index), "word").where(F.size("held") - F.col("at") >= F.col("need")))
    common = F.size(F.array_intersect("held", "template"))
    return (pairs.where(common >= F.col("need"))
            .select("doc_id", "label", (common / F.size("template")).alias("share"), "block"))


def named_notices(docs: DataFrame, notices: list[Notice]) -> DataFrame:
    """(doc_id, label, share) for each block that holds the names of a notice
    and, near them, enough of its words."""
    rows = [(str(k), n.label, n.names[0].split()[0], [f" {x} " for x in n.names], sorted(set(n.text.split())),
             len(n.text.split()) + OTHER_WORDS) for k, n in enumerate(notices)]
    known = docs.sparkSession.createDataFrame(
        rows, "notice string, label string, first string, names array<string>, template array<string>, reach int")
    # Few documents hold any of these words, and only they are cut into blocks.
    firsts = "|".join(sorted({row[2] for row in rows}))
    likely = docs.where(F.col("text").rlike(f"(?i)(?<![0-9a-z])(?:{firsts})(?![0-9a-z])"))
    alike = blocks_like_templates(likely, {row[0]: n.text for row, n in zip(rows, notices)})
    near = """transform(filter(transform(words, (w, i) -> if(w = first, i, -1)), i -> i >= 0),
                        i -> slice(words, greatest(i - reach, 0) + 1, 2 * reach + 1))"""
    named = f"filter({near}, x -> forall(names, name -> contains(concat(' ', array_join(x, ' '), ' '), name)))"
    share = f"array_max(transform({named}, x -> size(array_intersect(x, template)) / size(template)))"
    return (alike.select("doc_id", F.col("label").alias("notice"), plain_words("block").alias("words"))
            .join(F.broadcast(known), "notice").select("doc_id", "label", F.expr(share).alias("share"))
            .where(F.col("share") >= CONTAINMENT - 1e-9))


def license_notices(docs: DataFrame, phrases: dict[str, str] = PHRASES,
                    notices: list[Notice] = NOTICES) -> DataFrame:
    """One row per document: doc_id, n_words, n_base, first_word, last_word,
    base_labels, labels, score.

    n_base counts the places where a phrase stands; first_word and last_word
    are the smallest and largest of them, null without any.  labels adds those
    of notices that some block contains well enough.  score is 1 where a
    phrase stands, else the best share of a template found, else 0.  Null and
    empty texts have no words and no labels.  Rows without a doc_id are left
    out; other columns are ignored.
    """
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    alike = (named_notices(docs, notices).groupBy("doc_id")
             .agg(F.collect_set("label").alias("more"), F.max("share").alias("share")))
    labels = F.array_union("base_labels", F.coalesce("more", F.expr("cast(array() AS array<string>)")))
    return (phrase_places(docs, phrases).join(alike, "doc_id", "left")
            .select("doc_id", "n_words", "n_base", "first_word", "last_word",
                    F.array_join(F.array_sort("base_labels"), ",").alias("base_labels"),
                    F.array_join(F.array_sort(labels), ",").alias("labels"),
                    F.when(F.col("n_base") > 0, F.lit(1.0)).otherwise(F.coalesce("share", F.lit(0.0))).alias("score")))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in the whole ``documents`` table."""
    return license_notices(spark.read.parquet(f"{folder}/documents.parquet"))
