"""Personal data and secrets replaced by keyed surrogates of the same kind.

One entity gets one surrogate wherever it is written, so references stay
connected, and different entities get different ones. A surrogate keeps the
original's format, script and letter case, and a name's gender.
"""

from __future__ import annotations

import hashlib
import re
import secrets
import unicodedata
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.tables import if_small, keep, read_table

#: Titles that mark a name, by the gender they tell.
TITLES = {"f": ("Mrs", "Ms", "Miss", "Frau", "Mme", "Madame", "Sra", "Señora", "Signora", "Госпожа", "Κυρία"),
          "m": ("Mr", "Herr", "Monsieur", "Sr", "Señor", "Signor", "Господин", "Κύριος"), "x": ("Dr", "Prof")}
#: Given names that mark a name without a title, by the gender they tell. Names that are also common words are left out.
MARKING = {"f": ("Alice Amelia Anna Barbara Camille Caroline Carmen Catherine Charlotte Christine Claire Diana Elizabeth Emily Emma Eva Fiona Hannah "
                 "Helen Isabelle Jane Jennifer Jessica Karen Katharina Laura Linda Lisa Lucía Margaret Maria Marie Mary Monika Nancy Natalie Nicole "
                 "Olivia Patricia Petra Rachel Rebecca Sabine Sandra Sarah Sophie Susan Teresa Ursula Victoria Анна Елена Мария Ольга Татьяна Μαρία Ελένη").split(),
           "m": ("Alexander Andreas Andrew Anthony Antonio Benjamin Brian Carlos Charles Christopher Daniel David Dieter Edward Ethan Fernando François "
                 "George Hans Henry Jacques James Jason Javier Jean John Jonathan Jorge José Joseph Juan Jürgen Kevin Klaus Lukas Manuel Martin Matthew "
                 "Michael Michel Miguel Nicholas Patrick Paul Pedro Peter Philippe Pierre Richard Robert Ryan Samuel Stefan Stephen Steven Thomas Timothy "
                 "Walter William Wolfgang Александр Дмитрий Иван Сергей Γιώργος Νίκος").split()}
#: Given names that stand in for others, by script and gender.
GIVEN = {"latin": {"f": "Ada Clara Elena Greta Ines Julia Lena Marta Nora Rosa Sofia Vera".split(),
                   "m": "Adam Bruno Carlo David Emil Felix Hugo Jonas Leo Marco Oscar Victor".split(),
                   "x": "Alex Andrea Charlie Dominique Jules Kim Noa Robin Sam Sascha Toni Vanja".split()},
         "cyrillic": {"f": "Анна Вера Дарья Елена Ирина Мария".split(), "m": "Антон Борис Виктор Иван Павел Роман".split(),
                      "x": "Саша Женя Валя Никита Слава Юля".split()},
         "greek": {"f": "Άννα Ελένη Ζωή Ιρένα Μαρία Σοφία".split(), "m": "Αλέξης Γιώργος Κώστας Νίκος Πέτρος Σταύρος".split(),
                   "x": "Αλέξ Ντένη Βάλια Κριστ Μάκη Σάσα".split()}}
#: Letters that stand in for those of a script, in lower case; other scripts use the letters around the original.
ALPHABETS = {"LATIN": "abcdefghijklmnopqrstuvwxyz", "CYRILLIC": "абвгдежзийклмнопрстуфхцчшщъыьэюя", "GREEK": "αβγδεζηθικλμνξοπρστυφχψω",
             "CJK": "".join(map(chr, range(0x4E00, 0x9FA6))), "HANGUL": "".join(map(chr, range(0xAC00, 0xD7A4)))}
#: Attempts after which a surrogate grows by a letter, so that a free one is always found.
GROW_AFTER = 4

_TITLE = "|".join(t for g in TITLES.values() for t in g)
#: Marks that stand on or beside letters, and belong to a word.
_MARKS = "".join(c for c in map(chr, range(0x300, 0x10000)) if unicodedata.category(c)[0] == "M")
_CAPITAL, _LETTER = r"[^\W\d_a-zа-яα-ω]", rf"(?:[^\W\d_]|[{_MARKS}])"
#: A word of a name, also O'Neil or Smith-Jones, and an initial, which stays as it is.
_NAME = rf"{_CAPITAL}(?:{_LETTER}+|(?=['’]{_CAPITAL}))(?:[-'’]{_CAPITAL}{_LETTER}+)*"
_INITIAL = rf"{_CAPITAL}\. ?"
_MARK = "|".join(sorted((n for names in MARKING.values() for n in names), key=lambda n: (-len(n), n)))
#: Fewer digits after the spaces of a table are not a phone number.
PHONE_DIGITS = 7
PATTERNS = {
    "email": r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+",
    "secret": r"\bAKIA[0-9A-Z]{16}\b|(?<=token = \")[^\"\s]{8,}|(?<=password=)\S{6,}|\b(?:sk|gh[pous])[-_][0-9A-Za-z]{16,}",
    "ip": r"(?<![\d.v])(?<![Vv]ersion )(?:\d{1,3}\.){3}\d{1,3}(?![\d.]*\d)",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){3,7}(?: ?[0-9A-Z]{1,3})?\b",
    "card": r"(?<![\w-])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?![\w-])",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "phone": r"(?<![\w+])\+\d[\d ().-]{6,16}\d(?!\w)|(?<![\w.-])\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?!\w)",
    "name": rf"\b(?P<titles>(?:(?:{_TITLE})\b\.? )+)(?P<name>(?:{_INITIAL})*{_NAME}(?: (?:{_INITIAL})*{_NAME}){{0,3}})",
    "person": rf"\b(?P<given>(?:{_MARK})(?:-{_NAME})?) (?P<rest>(?:{_INITIAL})*{_NAME}(?: {_NAME})?)",
}
_ANY = re.compile("|".join(f"(?P<{kind}_>{pattern})" for kind, pattern in PATTERNS.items()))
#: A text without any of these has no entity.
_HINT = re.compile(r"[@\d]|AKIA|token = \"|password=|sk[-_]|gh[pous][-_]|\b(?:" + f"{_TITLE}|{_MARK})")
_GENDER = {word: gender for table in (TITLES, MARKING) for gender, words in table.items() for word in words}


@dataclass(frozen=True)
class Entity:
    """A piece of personal data: where it stands, and what all its spellings share.

    Each word of a name is one: a surname, or a given name within its family.
    """

    kind: str
    start: int
    end: int
    text: str
    family: str = ""

    @property
    def same(self) -> str:
        if self.kind.startswith("given"):
            return f"{self.text.lower()} {self.family}"
        if self.kind in ("card", "phone", "ssn", "iban"):
            return "".join(c for c in self.text if c.isalnum())
        return self.text if self.kind == "secret" else self.text.lower()


def _again(kind: str, same: str, text: str) -> Entity:
    """An entity from what its spellings share and one of them."""
    return Entity(kind, 0, len(text), text, same.rpartition(" ")[2] if kind.startswith("given") else "")


def _names(text: str, titled: list[tuple[set[str], list[str]]]) -> list[Entity]:
    """Every mention, with or without a title, of the people that have one somewhere in the text.

    ``titled`` has the genders that each one's titles tell, and the words of the
    name. People are linked by surname; one word alone is a surname unless it is
    only known as a given name.
    """
    families = {words[-1].lower(): set() for _, words in titled if len(words) > 1}
    people: dict[str, dict[str, set[str]]] = {}
    for genders, words in titled:
        for word in words[:-1]:
            people.setdefault(word.lower(), {}).setdefault(words[-1].lower(), set()).update(genders)
    for genders, words in titled:
        low = words[-1].lower()
        if len(words) == 1 and low in people and low not in families:
            for own in people[low].values():
                own.update(genders)
        elif len(words) == 1:
            families.setdefault(low, set()).update(genders)
    spelled = {x for _, words in titled for w in words for x in (w, w.upper(), w.capitalize())}
    spelled = sorted(spelled, key=lambda w: (-len(w), w))
    cased = "|".join(re.escape(w) for w in spelled if w[0].lower() != w[0].upper())
    whole = "|".join(re.escape(w) for w in spelled if w[0].lower() == w[0].upper())  # scripts that may write words without spaces
    pattern = "|".join([rf"(?<![^\W_])(?:{cased})(?![^\W_])"] * bool(cased) + [whole] * bool(whole))
    found: list[Entity] = []
    for match in reversed(list(re.finditer(pattern, text))):
        low, (start, end) = match[0].lower(), match.span()
        after = found[-1] if found and re.fullmatch(rf" (?:{_INITIAL})*", text[end:found[-1].start][:40]) else None
        family = after and (after.family or after.text.lower())
        if low not in people or low in families and family not in people[low]:
            found.append(Entity("surname", start, end, match[0]))
            continue
        family = family if family in people[low] else next(iter(people[low]))
        told = (people[low][family] - {"x"}) or (families[family] - {"x"})
        found.append(Entity("given-" + (min(told) if len(told) == 1 else "x"), start, end, match[0], family))
    return found


def find_entities(text: str | None) -> list[Entity]:
    """All entities of a text in order; the earliest, then the first kind listed wins where they overlap.

    A person needs a title or a common given name somewhere in the text.
    """
    found, titled = [], []
    for match in _ANY.finditer(text) if text and _HINT.search(text) else ():
        if match["name"]:
            words = re.findall(_NAME, match["name"])
            genders = {_GENDER[t] for t in re.findall(_TITLE, match["titles"])}
            words = words[:next((k for k, w in enumerate(words) if w[0].islower()), len(words))]
            titled += [(genders, words)] * bool(words)
        elif match["given"]:
            titled.append(({_GENDER[re.match(_MARK, match["given"])[0]]}, [match["given"], *re.findall(_NAME, match["rest"])]))
        elif match.lastgroup == "phone_" and sum(c.isdecimal() for c in match[0]) < PHONE_DIGITS:
            continue
        elif _replaceable(match[0]):
            found.append(Entity(match.lastgroup[:-1], *match.span(), match[0]))
    if not titled:
        return found
    apart: list[Entity] = []
    for entity in sorted(found + _names(text, titled), key=lambda e: (e.start, -e.end)):
        if not apart or entity.start >= apart[-1].end:
            apart.append(entity)
    return apart


def count_entities(entities: list[Entity]) -> int:
    """How many there are, where a given name counts with the name that follows it."""
    return len(entities) - sum(a.kind.startswith("given") and b.kind.startswith(("given", "surname")) and b.start == a.end + 1
                               for a, b in zip(entities, entities[1:]))


def _stream(key: bytes, *parts: object):
    block = 0
    while True:
        data = "\0".join(map(str, (*parts, block))).encode("utf-8", "surrogatepass")
        yield from hashlib.blake2b(data, key=key, digest_size=64).digest()
        block += 1


def _script(letter: str) -> str:
    return unicodedata.name(letter, "").split(" ")[0].split("-")[0]


@lru_cache(4096)
def _pool(c: str) -> str:
    """What may stand in for a digit or a lower-case letter; nothing for any other character."""
    if c.isdecimal():
        zero = ord(c) - unicodedata.decimal(c)
        return "".join(map(chr, range(zero, zero + 10)))
    if not c.isalpha():
        return ""
    script, block = _script(c), ord(c) & ~0x7F
    return ALPHABETS.get(script) or "".join(
        x for x in map(chr, range(block, block + 128)) if x.isalpha() and x == x.lower() and len(x.upper()) == 1 and _script(x) == script) or ALPHABETS["LATIN"]


def _alike(text: str, stream, letters: str | None = None) -> str:
    """Each digit and letter replaced by another of its kind, script and case."""
    out = []
    for c in text:
        low = c.lower() if len(c.lower()) == 1 else c
        pool = letters if letters and c.isalpha() else _pool(low)
        if pool:
            new = pool[(next(stream) << 8 | next(stream)) % len(pool)]
            c = new.upper() if c != low else new
        out.append(c)
    return "".join(out)


def _replaceable(text: str) -> bool:
    return any(c.isalpha() or c.isdecimal() for c in text)


def _grown(text: str, attempt: int) -> str:
    """``text`` with more letters of its own script the more attempts were in vain."""
    return text + next((c for c in reversed(text) if c.isalpha()), "a") * (attempt // GROW_AFTER)


def _luhn(digits: str) -> str:
    """The check digit that completes a card number."""
    total = sum(sum(divmod(int(d) * (2 - k % 2), 10)) for k, d in enumerate(reversed(digits)))
    return str(-total % 10)


def surrogate(entity: Entity, key: bytes, attempt: int = 0) -> str:
    """What stands in for an entity: made from what its spellings share, then written as it was."""
    kind, same = entity.kind, entity.same
    stream = _stream(key, kind, same, attempt)
    if kind == "email":
        local, _, host = entity.text.lower().partition("@")
        return f"{_alike(_grown(local, attempt), stream)}@{_alike(host.split('.')[0], stream)}.example.net"
    if kind == "ip":
        # Private addresses first; then any, and at last with a port, so that there are more than texts can name.
        new = ".".join([*(["10"] if attempt < GROW_AFTER else [str(next(stream))]), *(str(next(stream)) for _ in range(3))])
        return new if attempt < 2 * GROW_AFTER else f"{new}:{1024 + (next(stream) << 8 | next(stream)) % 64000}"
    if kind == "surname":
        return _alike(_grown(entity.text, attempt), stream)
    if kind.startswith("given"):
        listed = GIVEN.get(_script(entity.text[0]).lower())
        if not listed:
            return _alike(_grown(entity.text, attempt), stream)
        new = "-".join(listed[kind[-1]][next(stream) % len(listed[kind[-1]])] for _ in range(1 + attempt // GROW_AFTER))
        return new.upper() if entity.text.isupper() else new
    if kind == "secret":
        start = 4 if same.startswith("AKIA") else 0
        rest = same[start:] if start else _grown(same, attempt)
        return same[:start] + _alike(rest, stream, letters="abcdef" if re.fullmatch("[0-9a-f]+", same) else None)
    fixed = {"card": 1, "iban": 2, "phone": 1 if entity.text[0] == "+" else 0}.get(kind, 0)
    new = same[:fixed] + _alike(same[fixed:] + same[-1] * (attempt // GROW_AFTER), stream)
    if kind == "card" and _luhn(same[:-1]) == same[-1]:
        new = new[:-1] + _luhn(new[:-1])
    left = iter(new)
    return "".join([next(left) if c.isalnum() else c for c in entity.text] + list(left))


def _entities(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, kind, same, text) of every different entity of each text."""
    def run(batches):
        for batch in batches:
            rows, found = [], []
            for k, text in enumerate(batch["text"]):
                own = {(e.kind, e.same): e.text for e in find_entities(text.as_py())}
                rows += [k] * len(own)
                found += [(*name, own[name]) for name in own]
            columns = [pa.array([f[i] for f in found], pa.string()) for i in range(3)]
            taken = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(taken), batch["text_hash"].take(taken), *columns],
                                             ["doc_id", "text_hash", "kind", "same", "text"])

    return docs.mapInArrow(run, "doc_id long, text_hash long, kind string, same string, text string")


def _with_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """(kind, same, text, attempt) with what the surrogate's own spellings would share."""
    def run(batches):
        for batch in batches:
            rows = list(zip(*(batch[c].to_pylist() for c in ("kind", "same", "text", "attempt"))))
            new = [surrogate(_again(kind, same, text), key, attempt) for kind, same, text, attempt in rows]
            found = [_again(kind, same, s).same for (kind, same, *_), s in zip(rows, new)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string())], [*batch.schema.names, "new"])

    return entities.select("kind", "same", "text", "attempt").mapInArrow(
        run, "kind string, same string, text string, attempt int, new string")


def settle_collisions(entities: DataFrame, key: bytes) -> DataFrame:
    """(kind, same, attempt) of the entities whose first surrogate is taken, with the first attempt that is free.

    A surrogate is taken if it is itself an entity of the corpus, or that of a smaller entity.
    """
    real = entities.select("kind", F.col("same").alias("new"), F.lit(True).alias("real"))
    current = keep(_with_surrogates(entities.withColumn("attempt", F.lit(0)), key), "surrogates")
    while True:
        owner = current.groupBy("kind", "new").agg(F.min("same").alias("owner"), F.count("*").alias("n")).join(real, ["kind", "new"], "left")
        taken = owner.where("n > 1 or real").select("kind", "new", F.when(F.col("real").isNull(), F.col("owner")).alias("owner"))
        again = keep(current.join(taken, ["kind", "new"]).where("not (same <=> owner)").select(
            "kind", "same", "text", (F.col("attempt") + 1).alias("attempt")), "collisions")
        if again.isEmpty():
            return current.where("attempt > 0").select("kind", "same", "attempt")
        others = current.join(again.select("kind", "same"), ["kind", "same"], "left_anti")
        current = keep(others.select("kind", "same", "text", "attempt", "new").union(_with_surrogates(again, key)), "surrogates")


def replace_private_data(docs: DataFrame, key: bytes | None = None) -> DataFrame:
    """``docs`` (doc_id, text, ...) with replaced texts and ``n_entities``; all other columns stay.

    The same ``key`` gives the same surrogates; without one a new key is drawn,
    and nobody can repeat or undo the run. Null texts stay null and have no
    entities; repeated rows are replaced alike.
    """
    key = key or secrets.token_bytes(32)
    hashed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("string").alias("text"))
    found = keep(_entities(hashed), "entities")
    distinct = found.groupBy("kind", "same").agg(F.min("text").alias("text"))
    moved = settle_collisions(keep(distinct, "distinct-entities"), key)
    moved = keep(found.join(if_small(keep(moved, "moved"), 200), ["kind", "same"]).groupBy("doc_id", "text_hash").agg(
        F.collect_set(F.struct("kind", "same", "attempt")).alias("moved")), "moved-in-texts")
    names = {c: f"_{k}" for k, c in enumerate(docs.columns)}
    rows = docs.select(*(F.col(f"`{c}`").alias(n) for c, n in names.items()))
    text, doc_id = names["text"], names["doc_id"]
    moved = if_small(moved.select(F.col("doc_id").alias("of"), F.col("text_hash").alias("hash"), "moved"), 500)
    rows = rows.join(moved, F.col(doc_id).cast("long").eqNullSafe(F.col("of")) & (F.xxhash64(text) == F.col("hash")), "left").drop("of", "hash")
    at = rows.columns.index(text)

    def run(batches):
        for batch in batches:
            texts, counts = [], []
            for text, moved in zip(batch.column(at).to_pylist(), batch["moved"].to_pylist()):
                attempts = {(m["kind"], m["same"]): m["attempt"] for m in moved or ()}
                parts, last, entities = [], 0, find_entities(text)
                for e in entities:
                    parts += [text[last:e.start], surrogate(e, key, attempts.get((e.kind, e.same), 0))]
                    last = e.end
                texts.append("".join([*parts, text[last:]]) if parts else text)
                counts.append(count_entities(entities))
            columns = [c for c, name in zip(batch.columns, batch.schema.names) if name != "moved"]
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int64())],
                                             [n for n in batch.schema.names if n != "moved"] + ["n_entities"])

    from pyspark.sql.types import LongType, StringType, StructType

    schema = StructType([f for f in rows.schema.fields if f.name != "moved"]).add("n_entities", LongType())
    schema[text].dataType = StringType()
    done = rows.mapInArrow(run, schema)
    return done.select(*(F.col(n).alias(c) for c, n in names.items()), "n_entities")


def private_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``documents`` with its personal data replaced, and how much there was."""
    return replace_private_data(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_entities", (F.col("n_entities") > 0).alias("changed"), "text")
