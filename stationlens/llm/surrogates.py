"""Replace personal data in texts by surrogates of the same type, format and script.

Detected are e-mail addresses, phone numbers, card numbers with a valid check digit, account numbers, social
security numbers, IP addresses, access tokens, and person names after a title or a common given name. Where
one word of such a name stands alone in the same text, it is replaced as well. Each surrogate comes from
a keyed permutation of all values of the same kind and format: digits stay digits, vowels vowels, capitals
capitals, and given names map to given names of the same gender. So one value has the same surrogate in
every text (coreference), and two values never share one (distinctness), without a table of all values. The
words of a name are replaced one by one, so that a later "Smith" still points to "Mr John Smith".
Checks exclude a surrogate that equals its own value or another value found in the same text; in that case
the permutation is applied again.

The replacement can be repeated only with the same key. Null texts stay null, texts without personal data
stay as they are, and repeated rows give equal results.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MALE_NAMES = "Adam Alexander Andreas Antonio Benjamin Bernard Carlos Charles Daniel David Felix François Frank George Hans Henry Jack Jacques James Jean John José Juan Karl Louis Luis Manuel Mark Martin Michael Miguel Oliver Paul Peter Pierre Robert Stefan Thomas Tom William".split()
FEMALE_NAMES = "Alice Amelia Andrea Anna Carmen Catherine Charlotte Claire Elena Elizabeth Emily Emma Eva Hannah Helen Ingrid Isabel Jane Julia Karin Laura Louise Lucía Margaret Maria Marie María Martha Mary Monika Nathalie Olivia Petra Rosa Sabine Sarah Sophie Susan Teresa Ursula".split()
MALE_TITLES = "Mr|Herr|Monsieur|Señor|Sr"
FEMALE_TITLES = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra"
OTHER_TITLES = "Dr|Prof"
TITLES = f"{MALE_TITLES}|{FEMALE_TITLES}|{OTHER_TITLES}".split("|")

_WORD = r"[^\W\d_][\w'’-]*"
_CAPITAL = rf"(?=[^\W\d_a-zß-öø-ÿ]){_WORD}"
PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]++@[\w-]+(?:\.[\w-]+)+",
    "token": r"(?<![\w])(?:[0-9a-f]{32,}|[0-9A-F]{32,}|(?:AKIA|ghp_|sk-|xox[bp]-)[\w-]{12,})(?![\w])",
    "secret": r"""(?i:(?:password|passwd|secret|token|api[_-]?key)["']?\s*[:=]\s*["']?)(?P<value>[^\s"']{8,})""",
    "ip": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{1,4}(?:[ .-]?\d{2,4}){1,4}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?!\w)",
    "iban": r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "card": r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w]|[.-]\d)",
    "person": rf"(?<!\w)(?:(?P<title>{MALE_TITLES}|{FEMALE_TITLES}|{OTHER_TITLES})\.? {_CAPITAL}(?: {_CAPITAL})?|(?:{'|'.join(MALE_NAMES + FEMALE_NAMES)}) {_CAPITAL})",
}
#: What follows a name but is no part of it.
_ENDING = re.compile(r"(?:['’]s|['’-]+)$")
#: A text without any of these has no entity. Arrow's \b knows ASCII letters only, so names end at their space.
_CUE = rf"@|\p{{Nd}}[\p{{Nd}} .-]{{6}}|\+\p{{Nd}}|[A-Z]{{2}}\p{{Nd}}|[0-9A-Fa-f]{{32}}|AKIA|ghp_|sk-|xox|(?i:passw|secret|token|api.?key)|\b(?:{MALE_TITLES}|{FEMALE_TITLES}|{OTHER_TITLES}|{'|'.join(MALE_NAMES + FEMALE_NAMES)})\.? "

ALPHABETS = ["0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ", "àáâäèéêëìíîïòóôöùúûü", "çñß", "ÀÁÂÄÈÉÊËÌÍÎÏÒÓÔÖÙÚÛÜ", "ÇÑ"]
ALPHABETS += ["".join(map(chr, r)) for r in (range(0x660, 0x66A), range(0x6F0, 0x6FA), range(0x966, 0x970), range(0x3B1, 0x3CA), range(0x391, 0x3A2), range(0x430, 0x450), range(0x410, 0x430), range(0x3041, 0x3095), range(0x30A1, 0x30F5), range(0x4E00, 0x9FA6))]
_CLASS = {c: a for a in ALPHABETS for c in a}
_HEX = {c: "0123456789abcdef" for c in "0123456789abcdef"}
ROUNDS = 8


def _number(key: bytes, *parts: object) -> int:
    return int.from_bytes(hashlib.blake2b("\x00".join(map(str, parts)).encode(), key=key, digest_size=64).digest())


def permute(value: str, key: bytes, kind: str, classes: dict[str, str] = _CLASS) -> str:
    """A keyed permutation of all strings with the same character classes at the same places.

    The places are split into two halves, read as numbers; each round adds a keyed function of one half to
    the other, modulo its size, which can be undone and so never maps two values to one.
    """
    places = [i for i, c in enumerate(value) if c in classes]
    form = "".join(classes[c][0] if c in classes else c for c in value)
    halves = [places[0::2], places[1::2]]
    sizes, numbers = [1, 1], [0, 0]
    for side, half in enumerate(halves):
        for i in half:
            alphabet = classes[value[i]]
            numbers[side] = numbers[side] * len(alphabet) + alphabet.index(value[i])
            sizes[side] *= len(alphabet)
    for turn in range(ROUNDS):
        side = turn % 2
        numbers[side] = (numbers[side] + _number(key, kind, form, turn, numbers[1 - side])) % sizes[side]
    out = list(value)
    for side, half in enumerate(halves):
        for i in reversed(half):
            alphabet = classes[value[i]]
            numbers[side], digit = divmod(numbers[side], len(alphabet))
            out[i] = alphabet[digit]
    return "".join(out)


def _luhn_digit(digits: str) -> str:
    total = sum(d if i % 2 else sum(divmod(2 * d, 10)) for i, d in enumerate(map(int, reversed(digits))))
    return str(-total % 10)


def _is_card(value: str) -> bool:
    """Whether the check digit is right and the first digit is one that card issuers use."""
    digits = re.sub(r"\D", "", value)
    return digits[0] in "23456" and _luhn_digit(digits[:-1]) == digits[-1]


def _card(value: str, key: bytes) -> str:
    digits = re.sub(r"\D", "", value)
    if _luhn_digit(digits[:-1]) != digits[-1]:
        new = permute(digits, key, "number")
        while _luhn_digit(new[:-1]) == new[-1]:
            new = permute(new, key, "number")
    else:
        new = digits[0] + permute(digits[1:-1], key, "card")
        new += _luhn_digit(new)
    fresh = iter(new)
    return re.sub(r"\d", lambda _: next(fresh), value)


def _name_words(name: str) -> list[str]:
    """The words of a person's name without titles."""
    return [w for w in name.split(" ") if w.rstrip(".") not in TITLES]


def _name(word: str, key: bytes) -> str:
    for names in (MALE_NAMES, FEMALE_NAMES):
        if word in names:
            order = sorted(names, key=lambda n: _number(key, "given name", n))
            return order[(order.index(word) + 1) % len(order)]
    return permute(word, key, "surname")


def _ip(value: str, key: bytes) -> str:
    number = int.from_bytes(map(int, value.split(".")))
    high, low = divmod(number, 1 << 16)
    for turn in range(ROUNDS):
        high, low = low, (high + _number(key, "ip", turn, low)) % (1 << 16)
    return ".".join(map(str, (high << 16 | low).to_bytes(4)))


def surrogate(kind: str, value: str, key: bytes) -> str:
    if kind == "ip":
        return _ip(value, key)
    if kind == "card":
        return _card(value, key)
    if kind == "name":
        return _name(value, key)
    if kind == "token" and all(c in _HEX for c in value):
        return permute(value, key, kind, _HEX)
    if kind == "phone" and value[0] == "+":  # the country stays
        country = re.match(r"\+\d{1,3}(?=\D)|\+\d", value).group()
        return country + permute(value[len(country) :], key, kind)
    return permute(value, key, kind)


class Replacer:
    def __init__(self, key: str):
        self.key = hashlib.blake2b(key.encode()).digest()
        self.pattern = re.compile("|".join(f"(?P<{kind}>{p})" for kind, p in PATTERNS.items()))
        self.word = re.compile(rf"(?<![\w'’-]){_CAPITAL}")

    def find(self, text: str) -> list[tuple[str, int, int]]:
        found = []
        for match in self.pattern.finditer(text):
            kind = next(k for k in PATTERNS if match.group(k) is not None)
            start, end = match.span("value" if kind == "secret" else kind)
            if kind == "secret" and re.fullmatch(r"[0-9a-f]{32,}", text[start:end]):
                kind = "token"
            if kind == "card" and not _is_card(text[start:end]):
                continue
            if kind == "email":
                end = start + len(text[start:end].rstrip(".-"))
            if kind == "person":
                end = start + len(_ENDING.sub("", text[start:end]))
            found.append((kind, start, end))
        return self._with_later_mentions(text, found)

    def _with_later_mentions(self, text: str, found: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
        """``found`` and all other places where a word of a found name stands alone."""
        names = {w for kind, a, b in found if kind == "person" for w in _name_words(text[a:b])}
        if not names:
            return found
        every, taken, place = [], [*found, ("", len(text), len(text))], 0
        for match in self.word.finditer(text):
            start, word = match.start(), _ENDING.sub("", match.group())
            while taken[place][2] <= start and place < len(found):
                place += 1
            if word in names and start + len(word) <= taken[place][1]:
                every.append(("person", start, start + len(word)))
        return sorted(found + every, key=lambda f: f[1])

    def replace(self, text: str) -> tuple[str, list[dict]]:
        """The text with surrogates, and each entity with its place in the new text."""
        found = self.find(text)
        values = {value for kind, a, b in found for value in (_name_words(text[a:b]) if kind == "person" else [text[a:b]])}
        chosen: dict[tuple[str, str], str] = {}
        used: set[str] = set()

        def choose(kind: str, value: str) -> str:
            if (kind, value) not in chosen:
                new = surrogate(kind, value, self.key)
                for _ in range(100):  # only formats with very few values can run out
                    if new not in values and new not in used:
                        break
                    new = surrogate(kind, new, self.key)
                chosen[kind, value] = new
                used.add(new)
            return chosen[kind, value]

        parts, entities, at, length = [], [], 0, 0
        for kind, start, end in found:
            value = text[start:end]
            if kind == "person":
                new = " ".join(w if w.rstrip(".") in TITLES else choose("name", w) for w in value.split(" "))
            else:
                new = choose(kind, value)
            parts += [text[at:start], new]
            length += start - at
            entities.append({"kind": kind, "start": length, "end": length + len(new), "surrogate": new})
            at, length = end, length + len(new)
        return "".join([*parts, text[at:]]), entities


ENTITIES = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("surrogate", pa.string())]))


def replace_personal_data(docs: DataFrame, key: str, *, text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` with surrogates in ``text_col``, and the column ``entities``.

    ``entities`` lists kind, start and end (characters in the new text) and surrogate; it replaces a column
    of that name.
    """
    source = docs.drop("entities").withColumn(text_col, F.col(text_col).cast("string"))
    names = [*source.columns, "entities"]
    place = names.index(text_col)

    def run(batches):
        replacer = Replacer(key)
        for batch in batches:
            column = batch.column(place)
            likely = pc.fill_null(pc.match_substring_regex(column, _CUE), False)
            texts = pc.filter(column, likely).to_pylist()
            results = [replacer.replace(t) for t in texts]
            new = pc.replace_with_mask(column, likely, pa.array([t for t, _ in results], column.type))
            found = iter(e for _, e in results)
            entities = pa.array([next(found) if hit else [] for hit in likely.to_pylist()], ENTITIES)
            arrays = [new if i == place else c for i, c in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays([*arrays, entities], names=names)

    schema = ", ".join(f"`{c}` {t}" for c, t in source.dtypes)
    return source.mapInArrow(run, schema + ", entities array<struct<kind:string,start:int,end:int,surrogate:string>>")
