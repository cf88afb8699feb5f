"""Who speaks how much in fully marked-up plays.

Files arrive as a binary-file listing and are parsed on the executors in the
encoding they declare.  An external DTD is never read, so a file that uses an
entity declared only there counts as malformed.
"""

from __future__ import annotations

import re
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.sources.xml_corpus import is_xml_path, title_of

#: White space in XML; a no-break space is part of a word.
BLANKS = re.compile(r"[ \t\r\n]+")
PARTS = "array<struct<speaker: string, speeches: long, lines: long, words: long, scenes: long>>"


def _spoken(line: ElementTree.Element) -> str:
    """The text of a line without stage directions."""
    inner = "".join(("" if part.tag == "stagedir" else _spoken(part)) + (part.tail or "") for part in line)
    return (line.text or "") + inner


def _speeches(root: ElementTree.Element):
    """Every speech with the scenes around it."""
    open_elements: list[tuple[ElementTree.Element, frozenset[int]]] = [(root, frozenset())]
    while open_elements:
        element, scenes = open_elements.pop()
        if element.tag == "speech":
            yield element, scenes
        if element.tag == "scene":
            scenes = scenes | {id(element)}
        open_elements += [(part, scenes) for part in element]


def speaking_parts_of(data: bytes | None) -> tuple[str, str | None, list[dict]]:
    """Status ('ok', 'malformed' or 'no_play'), title and one entry per speaker of a file."""
    try:
        root = ElementTree.fromstring(data or b"")
    except (ElementTree.ParseError, ValueError, LookupError):  # the last two: an encoding that cannot be read
        return "malformed", None, []
    if next(root.iter("play"), None) is None:
        return "no_play", None, []
    parts: dict[str | None, dict] = {}
    for speech, scenes in _speeches(root):
        names = {BLANKS.sub(" ", "".join(speaker.itertext())).strip(" ") for speaker in speech.iter("speaker")} - {""}
        lines = [_spoken(line) for line in speech.iter("line")]
        words = sum(len([w for w in BLANKS.split(line) if w]) for line in lines)
        for name in names or {None}:
            part = parts.setdefault(name, {"speaker": name, "speeches": 0, "lines": 0, "words": 0, "scenes": set()})
            part["speeches"] += 1
            part["lines"] += len(lines)
            part["words"] += words
            part["scenes"] |= scenes
    return "ok", title_of(root), [part | {"scenes": len(part["scenes"])} for part in parts.values()]


def _parse(content: pa.Array) -> pa.Array:
    part = pa.struct([("speaker", pa.string()), *((name, pa.int64()) for name in ("speeches", "lines", "words", "scenes"))])
    kind = pa.struct([("status", pa.string()), ("title", pa.string()), ("parts", pa.list_(part))])
    rows = (speaking_parts_of(data.as_py()) for data in content)
    return pa.array([dict(zip(("status", "title", "parts"), row)) for row in rows], kind)


def parse_plays(files: DataFrame) -> DataFrame:
    """``path, status, title, parts`` of every file whose path ends in '.xml'."""
    parse = F.arrow_udf(_parse, f"status string, title string, parts {PARTS}")
    return files.filter(is_xml_path(F.col("path"))).select("path", parse("content").alias("_p")).select("path", "_p.*")
