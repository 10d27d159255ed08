"""Replace personal data by pseudonyms of the same format.

Each value is read as a number within the set of values of its format and
moved to another one by a keyed Feistel network, a permutation of that set. So
a card number stays a valid card number and a date a date, equal values have
equal pseudonyms in all documents, and whoever has the key can undo them.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.session import ship_package, table

KEY_SETTING = "spark.courtside.pseudonymKey"
FEISTEL_ROUNDS = 8
ROWS_AT_ONCE = 1_000  # texts held as Python strings
SECRET_BLOCK = 512  # characters of a secret that are permuted at once; longer ones have several blocks

FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1), dt.date(2099, 12, 31)

# A bare value after a name other than password is a secret only if it mixes letters and digits: code and prose have words there.
SECRET_NAME = r"(?i:passwo?r?d|pwd|token|secret|key)[\"']?\s{0,4}[=:]\s{0,4}"
SECRET_START = re.compile(SECRET_NAME + r"[\"']?")
PATTERN = re.compile(
    r"(?P<email>(?<![\w.%+-])[\w.%+-]{1,64}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}(?![\w-]))"
    r"|(?P<secret>\b(?:AKIA|ASIA)[A-Z0-9]{16}\b|(?i:passwo?r?d|pwd)[\"']?\s{0,4}[=:]\s{0,4}[\w+/-]{6,}"
    rf"|{SECRET_NAME}(?:\"[^\s\"]{{6,}}|'[^\s']{{6,}}|(?=[\w+/-]*[0-9])(?=[\w+/-]*[A-Za-z])[\w+/-]{{8,}}))"
    r"|(?P<iban>\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b)"
    r"|(?P<ip>(?<![\w.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![\w]|\.[0-9]))"
    r"|(?P<date>(?<![\w./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}(?=T[0-9]{2})|(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4}|[0-9]{2}\.[0-9]{2}\.[0-9]{4})(?![\w/-])))"
    r"|(?P<ssn>(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-]))"
    r"|(?P<phone>(?<![\w+])(?:(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4}"
    r"|\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)[ .-]?)?[0-9]{2,4}(?:[ .-]?[0-9]{2,4}){1,5})(?!\w|\.[0-9]))"
    r"|(?P<card>(?<![\w.-])[0-9](?:[ -]?[0-9]){12,18}(?![\w]|[.-][0-9]))"
)

# How card numbers are usually written; what follows such a number is no part of it.
CARD_RUN = re.compile(r"[0-9]{13,19}(?![0-9])")
CARD_GROUPS = re.compile(r"[0-9]{4}([ -])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{4,5})(?![0-9])")
IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FO GL NL SD FK", 19: "MK SI", 20: "AT BA EE KZ LT LU XK MN", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB NI PL SV", 29: "BR EG PS QA UA",
        30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}


class Feistel:
    """Keyed permutations of the integers below a size, one per size and purpose."""

    def __init__(self, key: str):
        self.key = hashlib.blake2b(key.encode(), digest_size=32).digest()

    def _step(self, purpose: str, turn: int, half: int, size: int) -> int:
        data = f"{purpose}:{turn}:{size}:{half}".encode()
        length = size.bit_length() // 8 + 9
        return int.from_bytes(hashlib.shake_256(self.key + data).digest(length), "big") % size

    def move(self, value: int, size: int, purpose: str, allowed: Callable[[int], bool] = lambda v: True, back: bool = False) -> int:
        """The image of ``value`` (or, with ``back``, its origin) among the allowed integers below ``size``.

        A step that lands outside is repeated from there, which keeps the
        mapping one to one.
        """
        left_size = math.isqrt(max(size - 1, 0)) + 1
        right_size = -(-size // left_size)
        turns = range(FEISTEL_ROUNDS)
        while True:
            left, right = divmod(value, right_size)
            for turn in reversed(turns) if back else turns:
                sign = -1 if back else 1
                if turn % 2:
                    right = (right + sign * self._step(purpose, turn, left, right_size)) % right_size
                else:
                    left = (left + sign * self._step(purpose, turn, right, left_size)) % left_size
            value = left * right_size + right
            if value < size and allowed(value):
                return value


def luhn_digit(payload: str) -> str:
    """The check digit that completes a card number."""
    total = 0
    for place, digit in enumerate(reversed(payload)):
        doubled = int(digit) * (2 if place % 2 == 0 else 1)
        total += doubled - 9 if doubled > 9 else doubled
    return str(-total % 10)


def iban_digits(country: str, account: str) -> str:
    """The two check digits of an IBAN."""
    number = "".join(str(int(c, 36)) for c in account + country + "00")
    return f"{98 - int(number) % 97:02d}"


def _readings(kind: str, text: str, first: bool) -> list[str]:
    """The values that may stand at the start of a match, which can reach into what follows them.

    Which come first depends on the format alone, so that pseudonyms are read
    like the values they stand for. Only the ``first`` reading of a row of
    numbers may take it whole without a usual grouping.
    """
    if kind == "iban":
        places = [place for place, c in enumerate(text, 1) if c != " "]
        length = IBAN_LENGTHS.get(text[:2], len(places))
        end = places[min(length, len(places)) - 1]
        return [text[:end]] if not text[end : end + 1].isalnum() else []
    if kind == "phone":
        while sum(c.isdigit() for c in text) > 15 and (shorter := re.match(r"(.*[0-9)])[ .-]+[0-9]+$", text)):
            text = shorter[1]
    if kind == "card":
        if run := CARD_RUN.match(text):
            return [run[0]]
        groups = CARD_GROUPS.match(text)
        return list(dict.fromkeys([*([groups[0]] if groups else []), *([text] if first else [])]))
    return [text]


def _refill(shape: str, digits: str) -> str:
    """``shape`` with its letters and digits replaced in turn."""
    following = iter(digits)
    return "".join(next(following) if c.isascii() and c.isalnum() else c for c in shape)


_ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


class Pseudonyms:
    """Pseudonyms under one key. A method returns None for text that only looks like its format."""

    def __init__(self, key: str, back: bool = False):
        self.feistel, self.back = Feistel(key), back

    def _number(self, digits: str, purpose: str, allowed: Callable[[str], bool] = lambda d: True) -> str:
        width = len(digits)
        moved = self.feistel.move(int(digits), 10**width, f"{purpose}{width}", lambda v: allowed(f"{v:0{width}d}"), self.back)
        return f"{moved:0{width}d}"

    def _characters(self, text: str, purpose: str) -> str:
        """Digits stay digits, and letters letters of their case; all else stays as it is."""
        kinds = [next((a for a in _ALPHABETS if c in a), None) for c in text]
        value, size = 0, 1
        for c, kind in zip(text, kinds):
            if kind:
                value, size = value * len(kind) + kind.index(c), size * len(kind)
        shape = "".join("x" if kind is None else str(_ALPHABETS.index(kind)) for kind in kinds)
        value, out = self.feistel.move(value, size, purpose + shape, back=self.back), []
        for c, kind in zip(reversed(text), reversed(kinds)):
            if kind:
                value, place = divmod(value, len(kind))
                c = kind[place]
            out.append(c)
        return "".join(reversed(out))

    def email(self, text: str) -> str:
        name, _, domain = text.partition("@")
        return f"{self._characters(name, 'email')}@{domain}"

    def secret(self, text: str) -> str:
        name = SECRET_START.match(text)
        kept = name.end() if name else 0
        kept += 4 if text[kept : kept + 4] in ("AKIA", "ASIA") else 0
        blocks = range(kept, len(text), SECRET_BLOCK)
        moved = [self._characters(text[at : at + SECRET_BLOCK], f"secret{number or ''}") for number, at in enumerate(blocks)]
        return text[:kept] + "".join(moved)

    def iban(self, text: str) -> str | None:
        plain = text.replace(" ", "")
        country, check, account = plain[:2], plain[2:4], plain[4:]
        if not 11 <= len(account) <= 30 or iban_digits(country, account) != check:
            return None
        moved = self._characters(account, "iban" + country)
        return _refill(text, country + iban_digits(country, moved) + moved)

    def ip(self, text: str) -> str | None:
        parts = [int(p) for p in text.split(".")]
        usable = lambda v: v >> 24 > 0
        value = int.from_bytes(bytes(parts), "big") if max(parts) < 256 else 0
        if not usable(value):
            return None
        return ".".join(map(str, self.feistel.move(value, 1 << 32, "ip", usable, self.back).to_bytes(4, "big")))

    def date(self, text: str) -> str | None:
        for form in ("%Y-%m-%d", "%d/%m/%Y", "%m/%d/%Y", "%d.%m.%Y"):
            try:
                day = dt.datetime.strptime(text, form).date()
            except ValueError:
                continue
            if not FIRST_DAY <= day <= LAST_DAY:
                return None
            days = (LAST_DAY - FIRST_DAY).days + 1
            # A slashed date may be read either way: it moves among those of which only this reading is possible, or both are.
            among = (lambda v: _reads_both_ways(v) == (day.day <= 12)) if "/" in text else (lambda v: True)
            moved = self.feistel.move((day - FIRST_DAY).days, days, "date" + ("/" if "/" in text else ""), among, self.back)
            return (FIRST_DAY + dt.timedelta(moved)).strftime(form)
        return None

    def ssn(self, text: str) -> str | None:
        valid = lambda d: d[:3] not in ("000", "666") and d[0] != "9" and d[3:5] != "00" and d[5:] != "0000"
        digits = text.replace("-", "")
        return _refill(text, self._number(digits, "ssn", valid)) if valid(digits) else None

    def phone(self, text: str) -> str | None:
        digits = re.sub(r"\D", "", text)
        if not 8 <= len(digits) <= 15:
            return None
        code = re.match(r"\+([0-9]{1,3})|(1)[ .-]", text)
        kept = len(code[1] or code[2]) if code and len(digits) >= 9 else 0
        number = digits[kept:]
        starts = lambda d: (d[0] in "01") == (number[0] in "01")
        return _refill(text, digits[:kept] + self._number(number, "phone", starts))

    def card(self, text: str) -> str | None:
        digits = re.sub(r"\D", "", text)
        if luhn_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
            return None
        groups = CARD_GROUPS.match(text)
        inner = len(re.sub(r"\D", "", groups[0])) if groups and groups[0] != text else 0
        # The usual groups at the start of a longer number must not become a card number of their own.
        alone = lambda d: not inner or luhn_digit((digits[0] + d)[: inner - 1]) != (digits[0] + d)[inner - 1 : inner]
        payload = digits[0] + self._number(digits[1:-1], "card", alone)
        return _refill(text, payload + luhn_digit(payload))

    def replace(self, text: str) -> tuple[str, int]:
        """The text with pseudonyms, and how many values were replaced."""
        count = done = start = tried = 0
        parts = []
        while match := PATTERN.search(text, start):
            start = match.start()
            for value in _readings(match.lastgroup, match[0], first=start >= tried):
                new = getattr(self, match.lastgroup)(value)
                if new is not None:
                    parts += text[done:start], new
                    done = start = start + len(value)
                    count += 1
                    break
            else:
                tried, start = max(tried, match.end()), start + 1
        return "".join([*parts, text[done:]]), count


def _reads_both_ways(days: int) -> bool:
    return (FIRST_DAY + dt.timedelta(days)).day <= 12


def with_pseudonyms(documents: DataFrame, key: str, count_name: str | None = None, back: bool = False) -> DataFrame:
    """The rows of ``documents`` with personal data in the column text replaced.

    Replaced are e-mail names, card numbers, IBANs, IP addresses, dates, US
    social security numbers, phone numbers, access keys, and what is given as a
    password, token, secret or key (``token = "..."``). Numbers
    that fail their format's check are left alone, and so are null and empty
    texts. ``count_name`` adds a column with the number of values replaced;
    (in place of a column of that name); ``back`` turns pseudonyms into the
    values they stand for.
    """
    ship_package(documents.sparkSession)
    documents = documents.drop(count_name) if count_name else documents
    schema = documents.withColumn(count_name, F.lit(0)).schema if count_name else documents.schema
    place = documents.columns.index("text")

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pseudonyms = Pseudonyms(key, back)
        for batch in (whole.slice(first, ROWS_AT_ONCE) for whole in batches for first in range(0, len(whole), ROWS_AT_ONCE)):
            column = batch.column(place)
            maybe = pc.fill_null(pc.match_substring_regex(column, "(?i)[0-9@]|(passwo?r?d|pwd|token|secret|key)[\"']?\\s*[=:]"), False)
            texts, counts = column.to_pylist() if pc.any(maybe).as_py() else None, [0] * len(column)
            for row in pc.indices_nonzero(maybe).to_pylist():
                texts[row], counts[row] = pseudonyms.replace(texts[row])
            columns = batch.columns
            if texts is not None:
                columns[place] = pa.array(texts, column.type)
            if count_name:
                columns = [*columns, pa.array(counts, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return documents.mapInArrow(replace, schema)


def session_key(spark) -> str:
    """The key set for the session under ``KEY_SETTING``; without one, pseudonyms can be undone by anyone."""
    return spark.conf.get(KEY_SETTING, "not secret")


def pseudonymous_documents(spark, data_dir: str) -> DataFrame:
    """The whole ``documents`` table with pseudonyms: doc_id, text and replaced (how many values)."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    return with_pseudonyms(documents, session_key(spark), "replaced")
