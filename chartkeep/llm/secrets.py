"""Find credentials in texts by patterns and by compression novelty.

Some secrets have a known form.  Others only look random: a string near a
sensitive word is compressed after its surroundings, with a dictionary of
common identifiers, and reported if it adds about as many bytes as a random
string of the same length and alphabet does there.
"""

from __future__ import annotations

import itertools
import random
import re
import string
from bisect import bisect_left, bisect_right

import zstandard
from pyspark.sql import DataFrame, SparkSession

from chartkeep.llm.common import id_and_text, map_batches, read_table, span_report

KINDS = ("assign", "access", "hex", "novel")

_ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
_SENSITIVE = re.compile(
    r"(?i:auth|bearer|credential|private|signature|passphrase|password|passwd|pwd|secret|token|api.?key|login)", re.ASCII
)
_RUN = re.compile(r"[A-Za-z0-9+/_=-]+")

# What random strings are written in, from few characters to many.
_ALPHABETS = [
    string.digits + "abcdef", string.digits + "ABCDEF", string.digits + string.ascii_lowercase,
    string.digits + string.ascii_uppercase, string.digits + string.ascii_letters, string.digits + string.ascii_letters + "+/",
]

# Words that code and configuration around secrets consists of.
IDENTIFIERS = """
access account address admin api application args array async auth authorization await base64 bearer boolean bucket
bytes callback certificate class client cloud code config configuration connection const content context cookie
credential credentials data database debug default delete description device digest document domain email enabled
encoding encrypted endpoint environment error event example exception export false file filter fingerprint format
function global handler hash header headers host http https identifier import index input integer interface internal
json key keys label language length license local localhost location logger login message method metadata module name
namespace network none null number object option options output package parameter params parent password path payload
permission port prefix private production profile project property protocol provider proxy public query record region
registry release remote request resource response result return role schema scope secret security self server service
session setting settings signature source string system table target template test text thread timeout timestamp
token true type undefined update url user username uuid value variable version void webhook window
""".split()


class SecretFinder:
    """Spans (kind, start, end) of the secrets in a text, in code points."""

    def __init__(self, identifiers: list[str], novelty: float, reach: int = 48, around: int = 200, shortest: int = 16):
        dictionary = zstandard.ZstdCompressionDict(
            " ".join(identifiers).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        self.compress = zstandard.ZstdCompressor(level=3, dict_data=dictionary).compress
        self.novelty, self.reach, self.around, self.shortest = novelty, reach, around, shortest

    def is_novel(self, text: str, start: int, end: int) -> bool:
        """Whether text[start:end] adds at least ``novelty`` times the
        compressed bytes to its surroundings that a random string would.

        The random string is compressed too, as its bytes a character depend
        on its length: short ones are stored as they are, long ones packed.
        """
        before, after = text[max(0, start - self.around) : start], text[end : end + self.around]
        bare = (before + after).encode("utf-8", "replace")
        used = set(text[start:end])
        alphabet = next((a for a in _ALPHABETS if used.issubset(a)), _ALPHABETS[-1])
        other = "".join(random.Random(end - start).choices(alphabet, k=end - start))
        least = len(self.compress(bare))
        added, most = (len(self.compress(bare + s.encode())) - least for s in (text[start:end], other))
        return added >= self.novelty * most

    def known(self, text: str) -> list[tuple[str, int, int]]:
        found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 8]
        if "AKIA" in text:
            found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
        return found + [("hex", *m.span()) for m in _HEX.finditer(text)]

    def novel(self, text: str, taken: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
        """Random strings that start at most ``reach`` after a sensitive word.

        If such words lie within an unbroken string, what follows each of them, up to
        the next, is looked at too, unless the whole string is reported.
        """
        words = [m.span() for m in _SENSITIVE.finditer(text)]
        if not words:
            return []
        starts, ends = zip(*words)
        taken = sorted((a, b) for _, a, b in taken)
        taken_starts, reached = [a for a, _ in taken], list(itertools.accumulate((b for _, b in taken), max))

        def is_secret(start: int, end: int) -> bool:
            value = text[start:end]
            if len(value) < self.shortest or not re.search("[0-9]", value) or not re.search("[A-Za-z]", value):
                return False
            earlier = bisect_left(taken_starts, end)
            return not (earlier and reached[earlier - 1] > start) and self.is_novel(text, start, end)

        found = []
        for run in _RUN.finditer(text):
            start, end = run.span()
            if end - start < self.shortest:
                continue
            first, last = bisect_right(ends, start), bisect_right(ends, end)
            if first and ends[first - 1] >= start - self.reach and is_secret(start, end):
                found.append(("novel", start, end))
                continue
            for i in range(first, last):
                part = ends[i], starts[i + 1] if i + 1 < last else end
                if is_secret(*part):
                    found.append(("novel", *part))
        return found

    def find(self, text: str) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
        """The spans of a known form, and all spans, each in order."""
        order = lambda span: (span[1], KINDS.index(span[0]))
        known = self.known(text)
        return sorted(known, key=order), sorted(known + self.novel(text, known), key=order)


def find_secrets(
    docs: DataFrame, identifiers: list[str] = IDENTIFIERS, novelty: float = 0.8, shortest: int = 16
) -> DataFrame:
    """doc_id, ``known`` and ``spans``, both arrays of (kind, start, end).

    ``known`` has the secrets of a known form; ``spans`` adds strings near a
    sensitive word that add at least ``novelty`` times the compressed bytes of
    a random string.  Such strings have ``shortest`` characters or more, with both
    letters and digits: shorter ones and plain words compress no better than random ones.
    Ends are exclusive.  Null and empty texts have no spans; repeated rows and
    rows without an id are searched like any other.
    """

    def make():
        finder = SecretFinder(identifiers, novelty, shortest=shortest)

        def step(rows: dict[str, list]) -> dict[str, list]:
            known, spans = zip(*map(finder.find, rows["text"])) if rows["text"] else ((), ())
            as_rows = lambda each: [[dict(zip(("kind", "start", "end"), s)) for s in found] for found in each]
            return {"doc_id": rows["doc_id"], "known": as_rows(known), "spans": as_rows(spans)}

        return step

    span = "array<struct<kind:string,start:int,end:int>>"
    return map_batches(id_and_text(docs), make, f"doc_id long, known {span}, spans {span}")


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Counts and positions of the secrets in all documents."""
    return span_report(find_secrets(read_table(spark, base, "documents")), KINDS[:3])
