"""Find personal data in texts: patterns propose, checksums confirm, context scores."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.batches import map_batches
from ledgerflow.session import read_table

KINDS = ("email", "ip", "card", "phone", "iban", "card_like")
BASE = KINDS[:4]

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
DOTTED = re.compile(r"\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
# Length of an account number by country; other codes have no such numbers.
IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST",
        26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD", 28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA",
        30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}
NOT_DIGIT = re.compile(r"[^0-9]+")



def whole_words(words: str) -> re.Pattern:
    """Any of the words by itself, also in the plural."""
    return re.compile(rf"\b(?:{words.replace(' ', '|').replace('_', ' ')})(?:s|es)?\b", re.IGNORECASE)


# Words near a span that make the kind likely or unlikely; _ stands for a space.
FOR = {kind: whole_words(words) for kind, words in {
    "email": "mail email contact write_to", "ip": "ip address host server", "card": "card visa mastercard credit payment",
    "phone": "phone telephone call tel mobile fax", "iban": "iban account bank transfer",
    "card_like": "card visa mastercard credit payment",
}.items()}
AGAINST = whole_words("version isbn order example serial release")
PRIOR = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9, "card_like": 0.2}


def luhn(digits: str) -> bool:
    total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def without_zeros(number: str) -> str:
    return number.lstrip("0")


def mod97(iban: str) -> bool:
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def ibans(text: str):
    """``(start, end)`` of every account number with a valid checksum.

    Capitals and digits that follow a number look like more of it, so it ends where its
    country's length is reached.
    """
    at = 0
    while m := IBAN.search(text, at):
        at = m.start() + 1
        length, end = IBAN_LENGTHS.get(m[0][:2], 0), 0
        while length and end < len(m[0]):
            length -= m[0][end] != " "
            end += 1
        if not length and end and m[0][end : end + 1] in ("", " ") and mod97(m[0][:end].replace(" ", "")):
            at = m.start() + end
            yield m.start(), at


def proposals(text: str, suffix: re.Pattern, letters: str):
    """Leftmost matches of (one or more ``letters``) + ``suffix``, in time linear in the text.

    The suffix starts with a character that is not in ``letters``, so each match is found at
    that character and extended to the left.
    """
    end = at = 0
    while found := suffix.search(text, at):
        head = text[end : found.start()]
        start = found.start() - (len(head) - len(head.rstrip(letters)))
        if start == found.start():
            at = found.start() + 1
            end = max(end, at)
        else:
            yield start, found.end()
            end = at = found.end()


def spans(text: str) -> list[tuple[int, int, str, float]]:
    """``(start, end, kind, score)`` of every span in ``text``, by start, then kind.

    ``email``, ``ip`` (parts to 255), ``card`` (12 to 19 digits, Luhn) and ``phone`` (9 to 15
    digits) are always reported. ``iban`` needs a valid mod-97 checksum. ``card_like``
    numbers of 13 to 16 digits fail Luhn, as mistyped ones do, and need context.
    """
    found = []
    if "@" in text:
        found += [(s, e, "email") for s, e in proposals(text, DOMAIN, LOCAL)]
    found += [
        (s, e, "ip") for s, e in proposals(text, DOTTED, "0123456789")
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in map(without_zeros, text[s:e].split(".")))
    ]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = NOT_DIGIT.sub("", m[0])
            if 12 <= len(digits) <= 19:
                if luhn(digits):
                    found.append((*m.span(), "card"))
                elif 13 <= len(digits) <= 16:
                    found.append((*m.span(), "card_like"))
    for m in PHONE.finditer(text):
        if 9 <= len(NOT_DIGIT.sub("", m[0])) <= 15:
            found.append((*m.span(), "phone"))
    found += [(s, e, "iban") for s, e in ibans(text)]
    scored = [(start, end, kind, score(text, start, end, kind)) for start, end, kind in found]
    kept = [x for x in scored if x[2] in BASE or x[3] >= 0.5]
    return sorted(kept, key=lambda x: (x[0], KINDS.index(x[2])))


def near(text: str, start: int, end: int, words: re.Pattern) -> bool:
    """Whether one of ``words`` stands within 40 characters of a span."""
    after = words.search(text, end, end + 60)  # the last word may reach further
    return bool(words.search(text, max(0, start - 40), start) or (after and after.start() < end + 40))


def score(text: str, start: int, end: int, kind: str) -> float:
    """Confidence from 0 to 1: the kind's own, moved by words within 40 characters."""
    moved = 0.4 * near(text, start, end, FOR[kind]) - 0.3 * near(text, start, end, AGAINST)
    return round(min(1.0, max(0.0, PRIOR[kind] + moved)), 3)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``found`` spans (start, end in code points, kind, score) of every row.

    Reads ``doc_id`` and ``text``, whole however long; other columns are ignored. A NULL or
    empty text has no spans.
    """

    def scan(columns):
        keys = ("start", "end", "kind", "score")
        return {"doc_id": columns["doc_id"], "found": [[dict(zip(keys, x)) for x in spans(t or "")] for t in columns["text"]]}

    schema = "doc_id bigint, found array<struct<start:bigint,end:bigint,kind:string,score:double>>"
    return map_batches(docs.select("doc_id", "text"), scan, schema)


def span_list(found):
    return F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of personal data in all of ``documents``, counted and listed."""
    found = F.col("found")
    count = lambda kind: F.size(F.filter(found, lambda x: x["kind"] == kind)).cast("bigint")
    base = F.filter(found, lambda x: x["kind"].isin(*BASE))
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in BASE],
        F.sha2(span_list(base), 256).alias("base_sha256"), span_list(found).alias("spans"),
    )
