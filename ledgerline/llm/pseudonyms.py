"""Format-preserving pseudonyms for personal numbers, dates and addresses in texts.

Each value is validated, then moved by a keyed Feistel permutation within the values of its
own format: a card number stays a card number with a fitting check digit, a date a date.
Equal values get equal pseudonyms in all documents, however they are punctuated, so links
between documents survive; without the key the originals can't be told.
"""

from __future__ import annotations

import datetime
import hashlib
import re
from math import isqrt, prod

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 10
FIRST_DAY, LAST_DAY = datetime.date(1900, 1, 1).toordinal(), datetime.date(2099, 12, 31).toordinal()

#: Kinds of values in the order in which they are tried at a place of the text.  Card numbers, which may run on over blanks, come last.
KINDS = {kind: re.compile(pattern, re.ASCII) for kind, pattern in {
    "email": r"(?<![\w.+-])[A-Za-z0-9][\w.+-]{0,63}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})+",
    "ip": r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)",
    "date": r"(?<![\w.-])(?:\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d{1,2}/\d{1,2}/\d{4}|\d{1,2}\.\d{1,2}\.\d{4})(?:(?![\w-])|(?=[Tt]\d\d))",
    "national": r"(?<![\w.-])\d{3}-\d\d-\d{4}(?![\w-])",
    "phone": r"(?<![\w.])(?:(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d{8,15}|\+\d{1,3}(?:[ .-]\d{2,4}){2,4})(?![\w-])",
    "card": r"(?<![\w.])\d(?:[ -]?\d){12,18}(?!\w)",
}.items()}
ANY_KIND = re.compile("|".join(p.pattern for p in KINDS.values()), re.ASCII)
#: Card numbers by their count of digits, long ones first, and how they are usually grouped.
CARDS = [re.compile(rf"(?<![\w.])\d(?:[ -]?\d){{{n - 1}}}(?!\w)", re.ASCII) for n in range(19, 12, -1)]
GROUPED = re.compile(r"\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1(?:\d{1,4}|\d{4}\1\d{3})|\d{4}([ -])\d{6}\2\d{4,5}", re.ASCII)


def permute(values: list[int], sizes: list[int], key: bytes, kind: str, back: bool = False) -> list[int]:
    """A keyed permutation of all lists whose i-th value lies in 0 to ``sizes[i] - 1``; ``back`` undoes it.

    A Feistel network over the two halves of the list, each read as one number.  A single value is
    cut into two digits of a square that holds all values, and moved on until it is one of them.
    """
    if len(values) == 1:
        side, value = isqrt(sizes[0] - 1) + 1, values[0]
        while True:
            high, low = permute([*divmod(value, side)], [side, side], key, kind, back)
            value = high * side + low
            if value < sizes[0]:
                return [value]
    middle = len(values) // 2
    moduli = [prod(sizes[:middle]), prod(sizes[middle:])]
    halves = [0, 0]
    for i, (v, n) in enumerate(zip(values, sizes, strict=True)):
        halves[i >= middle] = halves[i >= middle] * n + v
    for r in reversed(range(ROUNDS)) if back else range(ROUNDS):
        own = r % 2
        told = f"{kind}|{sizes}|{r}|{halves[1 - own]}".encode()
        move = int.from_bytes(hashlib.blake2b(told, key=key, digest_size=32).digest())
        halves[own] = (halves[own] + (-move if back else move)) % moduli[own]
    out = []
    for i in reversed(range(len(values))):
        halves[i >= middle], v = divmod(halves[i >= middle], sizes[i])
        out.append(v)
    return out[::-1]


def refill(text: str, digits: list[int]) -> str:
    """The text with its digits replaced in order."""
    new = iter(digits)
    return re.sub(r"\d", lambda _: str(next(new)), text, flags=re.ASCII)


def check_digit(digits: list[int]) -> int:
    """The Luhn check digit of a number given without it."""
    return -sum(d if i % 2 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))) % 10


def is_card(text: str) -> bool:
    digits = [int(c) for c in text if c.isdigit()]
    return check_digit(digits[:-1]) == digits[-1]


def card_end(text: str, start: int) -> int | None:
    """Where the card number that begins at ``start`` ends.

    Numbers beside a card may seem to belong to it, so one in usual groups goes before all others that it overlaps.
    """
    valid = lambda at: [m for p in CARDS if (m := p.match(text, at)) and is_card(m[0])]
    grouped = lambda found: [m for m in found if GROUPED.fullmatch(m[0])]
    found = valid(start)
    if first := grouped(found):
        return first[0].end()
    if not found or any(grouped(valid(at)) for at in range(start + 1, found[0].end())):
        return None
    return found[0].end()


def value_at(text: str, start: int, key: bytes) -> tuple[str, int, str] | None:
    """Kind, end and pseudonym of the value that begins at ``start``."""
    for kind, pattern in KINDS.items():
        if m := pattern.match(text, start):
            end = card_end(text, start) if kind == "card" else m.end()
            if end and (new := pseudonym(kind, text[start:end], key)) is not None:
                return kind, end, new
    return None


def pseudonym(kind: str, text: str, key: bytes, back: bool = False) -> str | None:
    """The pseudonym of a value, or its original with ``back``; None where the text isn't such a value."""
    digits = [int(c) for c in text if c.isdigit()]
    if kind == "email":
        name, domain = text.split("@")
        classes = {**dict.fromkeys("0123456789", "0"), **dict.fromkeys(map(chr, range(97, 123)), "a"), **dict.fromkeys(map(chr, range(65, 91)), "A")}
        places = [i for i, c in enumerate(name) if c in classes]
        moved = permute([ord(name[i]) - ord(classes[name[i]]) for i in places], [10 if name[i].isdigit() else 26 for i in places], key, f"{kind}|{domain.lower()}", back)
        out = list(name)
        for i, v in zip(places, moved, strict=True):
            out[i] = chr(ord(classes[name[i]]) + v)
        return f"{''.join(out)}@{domain}"
    if kind == "ip":
        parts = [int(p) for p in text.split(".")]
        return ".".join(map(str, permute(parts, [256] * 4, key, kind, back))) if max(parts) < 256 else None
    if kind == "date":
        parts, sign = re.split(r"[-/.]", text), re.search(r"[-/.]", text)[0]
        for order in [(0, 1, 2)] if len(parts[0]) == 4 else {"-": [(0, 1, 2)], "/": [(2, 0, 1), (2, 1, 0)], ".": [(2, 1, 0), (2, 0, 1)]}[sign]:
            try:
                date = datetime.date(*(int(parts[i]) for i in order))
            except ValueError:
                continue
            break
        else:
            return None
        if not FIRST_DAY <= date.toordinal() <= LAST_DAY:
            return None
        # Days above 12 stay above 12, so the order of day and month is read from the new date as from the old one.
        moved = None
        while moved is None or (moved.day > 12) != (date.day > 12):
            day = (moved or date).toordinal() - FIRST_DAY
            moved = datetime.date.fromordinal(FIRST_DAY + permute([day], [LAST_DAY - FIRST_DAY + 1], key, kind, back)[0])
        wide = dict(zip(order, (f"{moved.year:04}", f"{moved.month:02}", f"{moved.day:02}"), strict=True))
        return sign.join(wide[i] for i in range(3))
    if kind == "card":
        if not is_card(text):
            return None
        moved = permute(digits[:-1], [10] * (len(digits) - 1), key, kind, back)
        return refill(text, [*moved, check_digit(moved)])
    if kind == "phone":
        fixed = max(0, len(digits) - 10) or (2 if text.startswith("+") else 0)  # the country's digits
        return refill(text, [*digits[:fixed], *permute(digits[fixed:], [10] * (len(digits) - fixed), key, kind, back)])
    return refill(text, permute(digits, [10] * len(digits), key, kind, back))


def replace_all(text: str | None, key: bytes) -> tuple[str | None, list[dict]]:
    """The text with pseudonyms, and what was replaced: kind, place in the new text, pseudonym."""
    if not text or not re.search(r"[0-9@]", text):
        return text, []
    out, found, at, size, start = [], [], 0, 0, 0
    while m := ANY_KIND.search(text, start):
        start = m.start()
        if not (value := value_at(text, start, key)):
            start += 1
            continue
        kind, end, new = value
        out += [text[at:start], new]
        size += start - at
        found.append({"kind": kind, "start": size, "value": new})
        size += len(new)
        at = start = end
    return ("".join([*out, text[at:]]), found) if found else (text, [])


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with personal values in ``text`` replaced, and ``pseudonyms``: what was put where.

    All other columns stay; one named ``pseudonyms`` is replaced.  Null and empty texts stay as
    they are.  Dates outside 1900 to 2099 and impossible ones are no dates; with slashes the month
    comes first and with dots the day, unless only the other order is possible.
    """
    docs = docs.drop("pseudonyms").withColumn("text", F.col("text").cast("string"))
    at = docs.columns.index("text")
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("value", pa.string())]))

    def replace(batches):
        for batch in batches:
            new = [replace_all(t, key) for t in batch.column(at).to_pylist()]
            columns = [*batch.columns, pa.array([f for _, f in new], kind)]
            columns[at] = pa.array([t for t, _ in new], batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "pseudonyms"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(replace, f"{schema}, pseudonyms array<struct<kind:string,start:long,value:string>>")
