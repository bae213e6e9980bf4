"""License notices in documents by conditional compression.

A block of text that repeats a license compresses better when the compressor already knows that license's
wording. Each candidate block is compressed with every license's wordings as a zstandard dictionary. Licenses
are tried from the largest saving down; the first whose wording really stands in the block, word for word or
nearly so, wins. Its words are then cut out and the rest is judged again, as a block may name several.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher
from functools import lru_cache, partial

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LEAD = "The license notice of this work reads as follows: "


@dataclass(frozen=True)
class Template:
    """How a license is named (any of ``names`` must stand there exactly) and the notice that goes with it."""

    names: tuple[str, ...]
    notice: str = ""

    @property
    def text(self) -> str:
        return "\n".join([self.notice, *(f"Licensed {name}.\n{_LEAD}{name}" for name in self.names)])


_GPL = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version {} of the License, or (at your option) any "
        "later version.")
# Names and notices as they are commonly written, by SPDX identifier where there is one.
TEMPLATES = {
    "Apache-2.0": Template(
        ("Apache License, Version 2.0", "Apache 2.0", "Apache-2.0 License"),
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with "
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    "MIT": Template(
        ("MIT License", "License: MIT", "Licensed under the MIT", "SPDX-License-Identifier: MIT"),
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction"),
    "GPL-3.0": Template(("GNU General Public License, version 3", "GPL-3.0", "GPLv3"), _GPL.format(3)),
    "GPL-2.0": Template(("GNU General Public License, version 2", "GPL-2.0", "GPLv2"), _GPL.format(2)),
    "GPL": Template(("GNU General Public License", "under the GPL", "GPL")),
    "LGPL-3.0": Template(("GNU Lesser General Public License, version 3", "LGPL-3.0", "LGPLv3")),
    "LGPL-2.1": Template(("GNU Lesser General Public License, version 2.1", "LGPL-2.1", "LGPLv2.1")),
    "AGPL-3.0": Template(("GNU Affero General Public License, version 3", "AGPL-3.0", "AGPLv3")),
    "BSD": Template(
        ("BSD License", "BSD 2-Clause", "BSD 3-Clause", "BSD 4-Clause", "2-Clause BSD", "3-Clause BSD", "4-Clause BSD"),
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:"),
    "MPL-2.0": Template(
        ("Mozilla Public License, v. 2.0", "MPL 2.0"),
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    "CC0-1.0": Template(
        ("CC0", "dedicated to the public domain"),
        "To the extent possible under law, the author has waived all copyright and related rights to this work."),
    "all-rights-reserved": Template(
        ("All rights reserved",), "No part of this publication may be reproduced without permission."),
}
for _parts in ("", " NonCommercial", " ShareAlike", " NoDerivatives", " NonCommercial ShareAlike", " NonCommercial NoDerivatives"):
    for _version in ("", " 1.0", " 2.0", " 2.5", " 3.0", " 4.0"):
        _short = "CC BY" + re.sub(r" (N|S)[a-z]+([A-Z])[a-z]+", r"-\1\2", _parts).upper() + _version
        TEMPLATES[_short.replace(" ", "-")] = Template(
            (_short, f"Creative Commons Attribution{_parts.replace(' ', '-')}{_version}"))

CUES = r"(?i)licen[sc]e|copyright|redistribut|permission is|rights reserved|public domain|creative commons|\bCC[ -]BY|\bCC0\b|\b[AL]?GPL"
_TAG = re.compile(r"SPDX-License-Identifier:\s*\(?([\w.+-]*\w\+?(?:\)?\s+(?:OR|AND)\s+\(?[\w.+-]*\w\+?)*)", re.I)
_WORD = re.compile(r"\d+(?:\.\d+)*|[^\W\d_]+")
# Spellings that mean the same, and words that say nothing about which license it is.
_SAME = {"licence": "license", "licensed": "license", "licenced": "license", "noncommercial": "nc", "sharealike": "sa",
         "noderivatives": "nd", "noderivs": "nd", "gplv": "gpl", "lgplv": "lgpl", "agplv": "agpl"}
_EMPTY = {"the", "version", "v", "software"}
_LEAST_SHARED = 8  # words; shorter stretches, such as "this work is licensed under", are common to many licenses

_LONG = 2_000

Size = Callable[[bytes, str], int]


@lru_cache(256)
def _packer(known: str) -> zstandard.ZstdCompressor:
    words = zstandard.ZstdCompressionDict(known.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    words.precompute_compress(level=19)
    return zstandard.ZstdCompressor(level=19, dict_data=words, write_content_size=False, write_dict_id=False)


def packed_size(data: bytes, template: str = "") -> int:
    """Compressed size of ``data`` for a reader who knows ``template``.

    A lead that every reader knows comes first, so that a first match costs no more than later ones and even
    short names can save something.
    """
    return len(_packer(f"{template}\n{_LEAD}").compress(_LEAD.encode() + data))


def _words(text: str) -> list[tuple[str, int, int]]:
    """Words with their places: lower case, one spelling, version 2.0 is 2."""
    found = ((m[0].lower(), *m.span()) for m in _WORD.finditer(text))
    return [(_SAME.get(w, w).removesuffix(".0"), a, b) for w, a, b in found if w not in _EMPTY]


@lru_cache(1024)
def _plain(text: str) -> tuple[str, ...]:
    return tuple(w for w, _, _ in _words(text))


@lru_cache(8)
def _beginnings(names: tuple[str, ...]) -> frozenset[tuple[str, ...]]:
    return frozenset(_plain(name)[:n] for name in names for n in range(2, len(_plain(name)) + 1))


def name_places(words: list[tuple[str, int, int]], name: str, others: frozenset[tuple[str, ...]]) -> list[tuple[int, int]]:
    """Where ``name`` stands among ``words``, unless the next word makes it the beginning of one of ``others``."""
    wanted = _plain(name)
    n = len(wanted)
    plain = tuple(w for w, _, _ in words)
    return [(words[i][1], words[i + n - 1][2]) for i, w in enumerate(plain)
            if w == wanted[0] and plain[i:i + n] == wanted and not (i + n < len(plain) and plain[i:i + n + 1] in others)]


def notice_place(words: list[tuple[str, int, int]], notice: str, least: float) -> tuple[tuple[int, int], list[str]] | None:
    """The stretch that follows ``notice`` best, and the words in which both differ there.

    ``-word`` is missing from the text, ``+word`` is added by it. At most ``1 - least`` of the words may differ, and
    no number may: it tells versions apart.
    """
    here, there = [w for w, _, _ in words], _plain(notice)
    if len(set(there).intersection(here)) < _LEAST_SHARED // 2:  # most blocks share next to nothing
        return None
    steps = SequenceMatcher(None, there, here, autojunk=False).get_opcodes()
    same = [i for i, step in enumerate(steps) if step[0] == "equal"]
    best, span = 0, None
    for first in same:
        shared = differ = 0
        for at in range(first, same[-1] + 1):
            kind, a, b, c, d = steps[at]
            if kind != "equal":
                if any(w[0].isdigit() for w in (*there[a:b], *here[c:d])):
                    break
                differ += b - a + d - c
                continue
            shared += b - a
            if shared >= _LEAST_SHARED and shared - differ > best and shared >= least * (shared + differ):
                best, span = shared - differ, (first, at)
    if span is None:
        return None
    if span[1] + 1 < len(steps):  # a number right after the stretch still belongs to it
        _, a, b, c, d = steps[span[1] + 1]
        if a < b and c < d and there[a][0].isdigit() and here[c][0].isdigit():
            return None
    differences = [w for kind, a, b, c, d in steps[span[0]:span[1] + 1] if kind != "equal"
                   for w in [f"-{x}" for x in there[a:b]] + [f"+{x}" for x in here[c:d]]]
    return (words[steps[span[0]][3]][1], words[steps[span[1]][4] - 1][2]), differences


def _tags_apart(block: str) -> list[str]:
    """The block without SPDX tags, and each license of a tag as a tag of its own."""
    tags = [re.sub(r"-only$|-or-later$|\+$", "", x) for tag in _TAG.findall(block)
            for x in re.split(r"\)?\s+(?:OR|AND)\s+\(?", tag, flags=re.I)]
    return [*(f"SPDX-License-Identifier: {x}" for x in tags), _TAG.sub(" ", block)]


def judge(block: str, templates: dict[str, Template], least: float, size: Size = packed_size) -> list[tuple[str, float, list[str]]]:
    """(license, saved share of the compressed size, differing words) of each license in a block.

    A license whose template does not make the block smaller is no candidate. An SPDX tag that no template
    names stands for itself.
    """
    others = _beginnings(tuple(name for t in templates.values() for name in t.names))
    found: dict[str, tuple[str, float, list[str]]] = {}
    for piece in _tags_apart(block):
        left, tag = dict(templates), _TAG.match(piece)
        while words := _words(piece):
            data = piece.encode("utf-8", "replace")
            alone = size(data, "")
            saved = {name: 1 - size(data, t.text) / alone for name, t in left.items()}
            for name in sorted((n for n in saved if saved[n] > 0), key=lambda n: (-saved[n], n)):
                near = left[name].notice and notice_place(words, left[name].notice, least)
                spans = [s for x in left[name].names for s in name_places(words, x, others)] + ([near[0]] if near else [])
                if spans:
                    break
            else:
                break
            found.setdefault(name, (name, saved[name], near[1] if near else []))
            del left[name]
            tag = None
            for a, b in spans:
                piece = piece[:a] + "\n" * (b - a) + piece[b:]
            piece = re.sub(r"\n+", " | ", piece)
        if tag:
            found.setdefault(tag[1], (tag[1], 0.0, []))
    return list(found.values())


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  templates: dict[str, Template] | None = None, least: float = 0.75) -> DataFrame:
    """License notices of every whole text: ``id_col``, ``start``, ``end``, ``license``, ``saved``, ``differences``.

    Candidate blocks are sentences and lines with a word that license notices use, joined where they follow
    each other. ``start`` and ``end`` are characters of the text. Null texts and texts without a notice
    give no rows; a notice that stands twice gives two, and so does one that names two licenses. Rows with a
    null id keep it.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.col("text").rlike(CUES))
    schema = T.StructType([rows.schema["id"], *T._parse_datatype_string(
        "start int, end int, license string, saved double, differences array<string>")])
    return rows.mapInArrow(partial(_scan, templates=templates or TEMPLATES, least=least), schema).withColumnRenamed("id", id_col)


def _scan(batches: Iterator[pa.RecordBatch], templates: dict[str, Template], least: float) -> Iterator[pa.RecordBatch]:
    cue, line = re.compile(CUES), re.compile(r"[^\n]+")
    verdict = lru_cache(50_000)(lambda block: judge(block, templates, least))
    for batch in batches:
        at, out = [], []
        for i, text in enumerate(batch.column(1).to_pylist()):
            for m in line.finditer(text):
                if cue.search(text, m.start(), m.end()):
                    for a, b in _sentences(text, m.start(), m.end(), cue):
                        notices = verdict(text[a:b])
                        at += [i] * len(notices)
                        out += [(a, b, *found) for found in notices]
        start, end, license_, saved, differences = zip(*out) if out else ((),) * 5
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(at, pa.int64())), pa.array(start, pa.int32()), pa.array(end, pa.int32()),
             pa.array(license_, pa.string()), pa.array(saved, pa.float64()), pa.array(differences, pa.list_(pa.string()))],
            names=["id", "start", "end", "license", "saved", "differences"])


def _sentences(text: str, start: int, end: int, cue: re.Pattern) -> list[tuple[int, int]]:
    """Spans of the sentences of a line that have a cue; neighbours form one block.

    "License:" and its like stay with the name that follows. Of a sentence longer than ``_LONG`` characters, what
    stands around its cues is taken.
    """
    spans: list[tuple[int, int]] = []
    last = None
    for m in re.compile(r"\S.*?(?:(?:[.!?]|(?<!(?i:licen[sc]e))(?<!(?i:identifier)):)(?=\s+[A-Z(]|$)|$)").finditer(text, start, end):
        if cue.search(text, m.start(), m.end()):
            if spans and last == spans[-1]:
                spans[-1] = spans[-1][0], m.end()
            else:
                spans.append(m.span())
            last = spans[-1]
        else:
            last = None
    return [near for a, b in spans for near in (_around_cues(text, a, b, cue) if b - a > _LONG else [(a, b)])]


def _around_cues(text: str, start: int, end: int, cue: re.Pattern) -> list[tuple[int, int]]:
    spans: list[tuple[int, int]] = []
    for m in cue.finditer(text, start, end):
        a, b = max(start, m.start() - _LONG // 4), min(end, m.end() + _LONG // 4)
        if spans and a <= spans[-1][1]:
            spans[-1] = spans[-1][0], b
        else:
            spans.append((a, b))
    return spans
