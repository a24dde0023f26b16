"""Licences named in texts, found by positional indexes of their rarest words.

A licence is known by short notices and by its own text and file headers.  How
many texts hold each licence word gives its inverse document frequency.

Short notices: a notice has a key phrase inside it, which is looked up by its
rarest word.  Where that word stands, all other words of the phrase must stand at
their relative places.  The share of the notice's words found around the phrase is
the score.

Licence texts and headers: the rarest word of every few words is indexed with its
place.  Where two neighbouring ones stand in a text as far apart as in a licence,
the licence is laid over the text at that place.  It counts if a key phrase stands
there word for word, which no other licence has, and nearly all words around it
agree.  So parts of a licence and edited copies are found too.

Only built-in DataFrame functions are used.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from functools import reduce
from importlib.resources import files
from operator import add, and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstat.llm.words import words
from civicstat.scratch import stored


@dataclass(frozen=True)
class Licence:
    label: str
    phrase: str
    notice: str
    counted: bool = False  # whether its places are reported


#: Common licences and how short notices name them.  Texts are folded with
#: ``lower``, which equals lower-casing A-Z for words without the letter k.
LICENCES = [
    Licence("mit", "under the mit license", "released under the mit license", True),
    Licence("apache-2", "apache license version 2", "licensed under the apache license version 2 0", True),
    Licence("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0", True),
    Licence("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
    Licence("gpl-2", "gnu general public license version 2", "licensed under the gnu general public license version 2"),
    Licence("gpl-3", "gnu general public license version 3", "licensed under the gnu general public license version 3"),
    Licence("lgpl", "gnu lesser general public license", "licensed under the gnu lesser general public license"),
    Licence("agpl", "gnu affero general public license", "licensed under the gnu affero general public license"),
    Licence("mpl-2", "mozilla public license version 2", "the mozilla public license version 2 0"),
    Licence("bsd", "redistributions in binary form must reproduce", "redistributions in binary form must reproduce the above copyright notice"),
]

#: Words in a passage: as many as it takes from "GNU" to the version in the header of a file under the GPL.
PASSAGE = 14
#: How many words of a passage must agree, and how many of them in a row are a key phrase.
AGREEING, KEY = 12, 6
#: A passage holds two whole stretches of this many words, so two indexed words or more.
STRETCH = 5
_GNU = "{} general public license as published by the free software foundation {} of the license or at your option any later version"
#: File headers and full names by label.  Their first passage, or all of them if shorter, is the key phrase.
HEADERS = [
    *[(label, _GNU.format(name, f"{either}version {version}"))
      for label, name, version in [
          ("gpl-2", "gnu", "2"), ("gpl-3", "gnu", "3"), ("lgpl", "gnu lesser", "2 1"), ("lgpl", "gnu lesser", "3"),
          ("lgpl", "gnu library", "2"), ("agpl", "gnu affero", "3")]
      for either in ("either ", "")],
    ("mpl-2", "mozilla public license v 2 0"),
    ("cc-by-nc", "creative commons attribution noncommercial"),
    ("cc-by-nc", "creative commons attribution non commercial"),
    ("cc-by-sa", "creative commons attribution sharealike"),
    ("cc-by-sa", "creative commons attribution share alike"),
]


def licence_texts() -> list[tuple[str, str]]:
    """Label and text of whole licences and of headers.

    A file is named after its label, or after several whose licences have most of it in common.
    """
    whole = sorted((x for x in files("civicstat.llm").joinpath("licence_texts").iterdir()), key=lambda x: x.name)
    return [(label, x.read_text("utf-8")) for x in whole for label in x.name.removesuffix(".txt").split(",")] + HEADERS


@dataclass(frozen=True)
class Template:
    """A licence text with the places of its key phrases, which are ``width`` words long."""

    label: str
    words: list[str]
    keys: set[int]
    width: int
    agreeing: int  # words that must agree in a passage around a key phrase


def templates(texts: list[tuple[str, str]]) -> list[Template]:
    """The texts that have a key phrase of their own; a phrase of several labels is none."""
    split = [(label, re.findall("[0-9a-z]+", text.lower())) for label, text in texts]
    holders = defaultdict(set)
    for label, parts in split:
        for i in range(len(parts) - KEY + 1):
            holders[tuple(parts[i : i + KEY])].add(label)
    found = []
    for label, parts in split:
        if len(parts) <= 2 * PASSAGE:
            found.append(Template(label, parts, {0}, min(len(parts), PASSAGE), 0))
        else:
            own = {i for i in range(len(parts) - KEY + 1) if holders[tuple(parts[i : i + KEY])] == {label}}
            found.append(Template(label, parts, own, KEY, AGREEING))
    return [x for x in found if x.keys and x.width]


def rarest_words(known: list[Template], often: dict[str, int]) -> set[str]:
    """The rarest words, as many as it takes to have one in each stretch of the templates.

    Words that equally many texts hold go by how often the templates have them.
    """
    stretches, places = [], defaultdict(list)
    for template in known:
        step = max(1, min(STRETCH, len(template.words) // 2))
        for i in range(0, len(template.words) - step + 1, step):  # whole stretches only
            for word in template.words[i : i + step]:
                places[word].append(len(stretches))
            stretches.append(False)
    rarest = set()
    for word in sorted(places, key=lambda w: (often.get(w, 0), len(places[w]), w)):
        if not all(stretches[i] for i in places[word]):
            rarest.add(word)
            for i in places[word]:
                stretches[i] = True
    return rarest


def document_frequency(documents: DataFrame, wanted: set[str]) -> dict[str, int]:
    """How many documents hold each wanted word; no more rows than wanted words reach the driver."""
    held = documents.select(F.explode(F.array_distinct(words(F.lower("text")))).alias("word"))
    return dict(held.where(F.col("word").isin(sorted(wanted))).groupBy("word").count().collect())


def _pairs(rare: str, wanted: list[int] | None = None) -> Column:
    """``(place, pair)`` of different neighbouring indexed words: both and how far they are apart, as one hash.

    A word and its own repetition are no pair, or texts that repeat a common word would all be looked at.
    """

    def pair(one: Column, after: Column) -> Column:
        found = F.struct(one["place"].alias("place"), F.xxhash64(one["word"], after["word"], after["place"] - one["place"]).alias("pair"))
        return F.when(one["word"] != after["word"], found)  # the last word has none after it

    after = F.slice(rare, 2, F.greatest(F.size(rare), F.lit(1)))
    pairs = F.array_compact(F.zip_with(rare, after, pair))
    return pairs if wanted is None else F.filter(pairs, lambda x: x["pair"].isin(wanted))


def template_items(spark: SparkSession, known: list[Template], rarest: set[str]) -> DataFrame:
    """The templates as a table, each with the pairs of its indexed words."""
    rows = [
        (i, x.label, x.words, [p in x.keys for p in range(len(x.words))], len(x.keys), x.width, x.agreeing,
         [(p, w) for p, w in enumerate(x.words) if w in rarest])
        for i, x in enumerate(known)
    ]
    schema = (
        "item int, label string, template array<string>, is_key array<boolean>, keys int, width int, agreeing int, "
        "rare array<struct<place:int,word:string>>"
    )
    return stored(spark.createDataFrame(rows, schema).withColumn("pairs", _pairs("rare")).drop("rare"), "licence-templates")


def texts_found(kept: DataFrame, items: DataFrame) -> DataFrame:
    """Per document with a key phrase of a template: row_key, the labels and the largest share of key phrases found."""
    # Where a template would lie in a document: its first word at ``shift``.
    held = kept.where(F.size("pairs") > 0)
    laid = held.select("row_key", F.inline("pairs")).join(items.select("item", F.inline("pairs").alias("at", "pair")), "pair")
    laid = laid.groupBy("row_key", "item", (F.col("place") - F.col("at")).alias("shift")).agg(
        (F.min("at") - PASSAGE).alias("first"), (F.max("at") + PASSAGE).alias("last")
    )
    laid = stored(laid, "licence-places")
    texts = held.select("row_key", "passage", "passage_start").distinct()

    # For each word of the template from ``first`` to ``last``, whether it stands in the text.
    into = F.col("shift") - F.col("passage_start")
    same = F.transform(
        F.sequence("first", "last"), lambda i: F.coalesce(F.get("passage", i + into) == F.get("template", i), F.lit(False))
    )

    def standing(same: Column) -> Column:
        """How many key phrases stand word for word within a passage that agrees."""
        def stands(i: Column) -> Column:
            at = i - F.col("first") + 1
            whole = ~F.array_contains(F.slice(same, at, F.col("width")), F.lit(False))
            passages = [F.slice(same, F.greatest(at - back, F.lit(1)), PASSAGE) for back in (0, (PASSAGE - KEY) // 2, PASSAGE - KEY)]
            agree = reduce(or_, [F.size(F.array_remove(x, False)) >= F.col("agreeing") for x in passages])
            return F.when(F.get("is_key", i) & F.get(same, at - 1), F.when(whole, agree).otherwise(False)).otherwise(False)

        return F.size(F.filter(F.sequence("first", "last"), stands))

    # The lambda's argument holds what agrees, so that it is worked out once.
    count = F.transform(F.array(same), standing)[0]
    inside = {"first": F.greatest("first", F.lit(0)), "last": F.least("last", F.size("template") - 1)}
    placed = texts.join(laid, "row_key").join(items.drop("pairs"), "item").withColumns(inside)
    found = placed.select("row_key", "label", (count / F.col("keys")).alias("share")).where(F.col("share") > 0)
    return stored(
        found.groupBy("row_key").agg(F.collect_set("label").alias("text_labels"), F.max("share").alias("text_share")), "licence-labels"
    )


def _row_key() -> Column:
    """Names a document by its id and text, so rows that repeat an id stay apart."""
    return F.xxhash64("doc_id", "text")


def licence_words(documents: DataFrame, noticed: set[str], rarest: set[str], pairs: list[int]) -> DataFrame:
    """Per document: id, row_key, number of words, the words of notices with their places, and where ``pairs`` stand.

    The passage that reaches from the first of these pairs to the last, with the
    words around them, is kept too, so that no text is read or moved again.
    """

    def placed(all_: Column, wanted: set[str]) -> Column:
        each = F.transform(all_, lambda w, i: F.when(w.isin(sorted(wanted)), F.struct(i.alias("place"), w.alias("word"))))
        return F.array_compact(each)

    def found(all_: Column) -> Column:
        return F.struct(
            F.size(all_).cast("long").alias("n_words"), placed(all_, noticed).alias("found"), placed(all_, rarest).alias("rare"),
            all_.alias("words"),
        )

    # The lambda's argument holds the words, so that they are split once per text.
    once = F.transform(F.array(words(F.lower("text"))), found)[0]
    split = documents.select("doc_id", _row_key().alias("row_key"), once.alias("x")).select("doc_id", "row_key", "x.*")
    paired = split.withColumn("pairs", _pairs("rare", pairs)).drop("rare")
    # Pairs are in the order of their places.
    start = F.greatest(F.get("pairs", F.lit(0))["place"] - PASSAGE, F.lit(0))
    end = F.get("pairs", F.size("pairs") - 1)["place"] + PASSAGE
    passage = F.when(F.size("pairs") > 0, F.slice("words", start + 1, end - start + 1))
    return paired.withColumns({"passage_start": start, "passage": passage}).drop("words")


def _stand(found: Column, start: Column, expected: list[str]) -> list[Column]:
    """For each expected word, whether it stands at its place from ``start`` on."""
    return [
        F.array_contains(found, F.struct((start + i).alias("place"), F.lit(w).alias("word"))) for i, w in enumerate(expected)
    ]


def phrase_starts(found: Column, licence: Licence, often: dict[str, int]) -> Column:
    """Where the licence's phrase begins; only places of its rarest word are looked at."""
    phrase = licence.phrase.split()
    rarest = min(range(len(phrase)), key=lambda i: (often.get(phrase[i], 0), i))
    places = F.transform(F.filter(found, lambda x: x["word"] == phrase[rarest]), lambda x: x["place"] - rarest)
    return F.filter(places, lambda start: reduce(and_, _stand(found, start, phrase)))


def notice_share(found: Column, licence: Licence, starts: Column) -> Column:
    """The largest share of the notice's words that stand around the phrase at one of its places."""
    notice, phrase = licence.notice.split(), licence.phrase.split()
    into = next(i for i in range(len(notice)) if notice[i : i + len(phrase)] == phrase)
    share = lambda start: reduce(add, [x.cast("int") for x in _stand(found, start - into, notice)]) / len(notice)
    return F.coalesce(F.array_max(F.transform(starts, share)), F.lit(0.0))


def scan_licences(documents: DataFrame, licences: list[Licence] = LICENCES,
                  texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """Per document: the licences it names or holds a part of.

    Returns doc_id, n_words, starts (of the key phrases of ``counted`` licences,
    words numbered from 0), counted_labels (of those phrases), labels (both
    distinct and sorted) and score, the best share of a notice or licence text
    that was found, or 0.  Null and empty texts name none.  ``texts`` are labels
    with licence texts, by default those of ``licence_texts``.
    """
    known = templates(licence_texts() if texts is None else texts)
    noticed = {w for x in licences for w in x.notice.split()}
    often = document_frequency(documents, noticed.union(*[x.words for x in known]))
    rarest = rarest_words(known, often)
    items = template_items(documents.sparkSession, known, rarest)
    pairs = [x.pair for x in items.select(F.explode("pairs.pair").alias("pair")).distinct().collect()]
    kept = stored(licence_words(documents, noticed, rarest, pairs), "licence-words")
    names = [f"starts_{k}" for k in range(len(licences))]
    held = texts_found(kept, items)
    placed = kept.join(held, "row_key", "left").select("*", *[phrase_starts(F.col("found"), x, often).alias(n) for n, x in zip(names, licences, strict=True)])

    def labels(chosen: list[Licence], more: Column) -> Column:
        named = [F.when(F.size(n) > 0, x.label) for n, x in zip(names, licences, strict=True) if x in chosen]
        return F.array_sort(F.array_distinct(F.concat(F.array_compact(F.array(*named)), more)))

    counted = [x for x in licences if x.counted]
    none = F.array().cast("array<string>")
    return placed.select(
        "doc_id", "n_words",
        F.array_sort(F.concat(*[F.col(n) for n, x in zip(names, licences, strict=True) if x.counted])).alias("starts"),
        labels(counted, none).alias("counted_labels"), labels(licences, F.coalesce("text_labels", none)).alias("labels"),
        F.greatest("text_share", *[notice_share(F.col("found"), x, F.col(n)) for n, x in zip(names, licences, strict=True)]).alias("score"),
    )
