"""Find passwords, tokens and keys in texts.

Three fixed patterns find secrets of known forms. A linear-chain conditional random field adds
others: it tags the words around anything unusual as the begin, the inside or the outside of a
secret, from each word's shape, its neighbours and what kind of text it stands in, and the
best sequence of tags is found by Viterbi decoding. The field is trained here, on made-up
lines, as real secrets should not be passed around.
"""

from __future__ import annotations

import random
import re
import string
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from shopledger.llm.texts import map_texts, read_table

either_case = lambda word: "".join(f"[{c.upper()}{c}]" if c.isalpha() else c for c in word)
NAMES = "|".join(map(either_case, ("password", "passwd", "secret", "token"))) + f"|{either_case('api')}_?{either_case('key')}"
ASSIGN = re.compile(rf"""({NAMES})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "tagged")

#: Words and single signs; a word may end in the padding of encoded data.
TOKEN = re.compile(r"""\w(?:[\w+/.~@%$!#*-]*[\w+/~$!#*-])?(?:==?(?=[\s"',;)]|$))?|[^\w\s]""")
#: Windows around these are tagged; running words without any are outside of secrets.
UNUSUAL = re.compile(
    r"[0-9=]|[a-z][A-Z]|[^\W_]{20}|\w-\w+-\w|"
    + "|".join(map(either_case, ("passw", "passphrase", "pwd", "secret", "token", "auth", "bearer", "credential", "key")))
)
BEFORE, AFTER = 60, 90
NAMING = re.compile(r"pass(?:word|wd|phrase)?$|pwd$|secret|token|key$|auth|bearer|credential", re.IGNORECASE)
CODE = re.compile(r"""[{};]|\w["']? ?= ?["'\w]""")


def shape(word: str) -> list[str]:
    """What a word looks like: its kinds of signs, length and variety."""
    if len(word) == 1 and not word.isalnum():
        return ["sign:" + (word if word in "=:\"'" else "other")]
    lower, upper, digit = (any(map(f, word)) for f in (str.islower, str.isupper, str.isdigit))
    kinds = "a" * lower + "A" * upper + "9" * digit
    if upper and lower and word[0].isupper() and word[1:].islower():
        kinds = "Aa"
    size = sum(len(word) >= n for n in (6, 10, 16, 24))
    out = [f"kinds:{kinds}", f"size:{size}", f"both:{kinds}{size}"]
    if NAMING.search(word):
        out.append("naming")
    if "@" in word or "." in word or "//" in word:
        out.append("address")
    if "-" in word:
        out.append(f"dashes:{min(word.count('-'), 3)}")
    letters = sum(map(str.isalpha, word))
    if digit and letters:
        turns = sum(a.isdigit() != b.isdigit() for a, b in zip(word, word[1:]))
        out.append(f"turns:{min(turns, 4)}")
    return out


def features(words: list[str], code: bool) -> list[list[str]]:
    """The features of each word of a window; ``code`` tells whether the text has code or settings."""
    shapes = [shape(w) for w in words]
    out, named = [], -5  # where the last naming word stood
    for i, own in enumerate(shapes):
        near = [f"before:{shapes[i - 1][0]}" if i else "before:none", f"after:{shapes[i + 1][0]}" if i + 1 < len(words) else "after:none"]
        if i - named <= 4:
            near += ["named", f"named:{own[-1] if len(own) < 3 else own[2]}"]
        out.append(["any", *own, *near, f"code:{code}:{own[0]}"])
        if "naming" in own:
            named = i
    return out


def made_up_texts(n: int, seed: int) -> list[tuple[str, int, int, bool]]:
    """Invented lines: text, start and end of its secret (equal if there is none) and whether it stands in code."""
    rng = random.Random(seed)
    pick = lambda signs, a, b: "".join(rng.choices(signs, k=rng.randint(a, b)))
    letters, mixed = string.ascii_lowercase, string.ascii_letters + string.digits
    word = lambda: pick(letters, 2, 11).capitalize() if rng.random() < 0.15 else pick(letters, 1, 11)
    number = lambda a, b: pick(string.digits, a, b)
    secret = lambda: rng.choice(
        [
            lambda: pick(mixed, 16, 44), lambda: pick(mixed + "+/", 20, 60) + "=" * rng.randint(0, 2), lambda: pick(letters, 4, 9) + number(2, 5) + rng.choice("!$#*"),
            lambda: "sk_" + pick(mixed, 20, 40), lambda: pick("0123456789ABCDEF", 20, 40), lambda: pick(mixed + "-_", 24, 50) + "9",
            lambda: " ".join(pick(mixed, 12, 20) for _ in range(2)),
            lambda: pick(string.ascii_letters, 14, 40), lambda: pick(letters, 4, 9) + pick(string.ascii_uppercase, 4, 9) + pick(letters, 3, 9),
            lambda: "".join(pick(letters, 4, 8).capitalize() for _ in range(rng.randint(3, 5))), lambda: "-".join(pick(letters, 3, 9) for _ in range(rng.randint(4, 6))),
        ]
    )()
    harmless = lambda: rng.choice(
        [
            lambda: f"({number(3, 3)}) {number(3, 3)}-{number(4, 4)}", lambda: f"+{number(1, 2)} {number(3, 3)} {number(3, 4)}-{number(4, 4)}",
            lambda: ".".join(number(1, 3) for _ in range(4)), lambda: f"{pick(letters, 2, 12)}.{number(1, 3)}@{pick(letters, 3, 9)}{number(1, 1)}.example.com",
            lambda: number(1, 19), lambda: f"20{number(2, 2)}-0{number(1, 1)}-1{number(1, 1)}", lambda: pick(letters, 3, 12) + number(1, 4), lambda: f"{number(1, 3)}.",
            lambda: f"https://{pick(letters, 3, 9)}.com/{pick(letters, 3, 9)}/{number(1, 6)}", lambda: f"{pick(letters, 3, 8)}_{pick(letters, 3, 8)} = {number(1, 5)}",
            lambda: pick(letters, 3, 9) + pick(letters, 3, 9).capitalize() + number(1, 2), lambda: f"{number(1, 3)}%", lambda: f"{word()} = {word()}", lambda: pick(string.ascii_uppercase, 3, 20) + "!!",
            lambda: rng.choice(["the secret of", "a token = the", "key: value", "password reset 24", "token 5 of 9"]), lambda: f"{number(1, 3)}x{number(2, 4)}", lambda: word() + rng.choice(["***", "$$$", "###"]),
            lambda: f"{rng.choice(['the password', 'a key', 'bearer', 'author', 'keyboard', 'credentials', 'passphrase', 'auth', 'Tokens', 'secret'])} {word()} {word()}",
            lambda: "-".join(pick(letters, 2, 8) for _ in range(rng.randint(2, 4))), lambda: pick(letters, 12, 30), lambda: pick(letters, 3, 9) + pick(letters, 3, 9).capitalize(),
        ]
    )()
    lines = []
    for _ in range(n):
        text, hidden, start = " ".join(word() for _ in range(rng.randint(0, 7))) + " ", "", 0
        if rng.random() < 0.4:
            name = rng.choice(["pwd", "PASSWORD", "auth", "Bearer", "client_secret", "access_token", "private_key", "credential", "passphrase", "db_password", "auth_key"])
            quote = rng.choice(["", "", '"', "'"])
            text += name + rng.choice([" ", " = ", "=", ": ", ":"]) + quote
            hidden = secret()
            start = len(text)
            text += hidden + quote
        else:
            text += harmless()
        text += " " + " ".join(word() for _ in range(rng.randint(0, 7)))
        lines.append((text, start, start + len(hidden), rng.random() < 0.5))
    return lines


def made_up_lines(n: int, seed: int) -> list[tuple[list[str], list[int], bool]]:
    """Words, tags (0 outside, 1 begin, 2 inside) and kind of text of invented lines."""
    lines = []
    for text, start, end, code in made_up_texts(n, seed):
        found = list(TOKEN.finditer(text))
        inside = [i for i, m in enumerate(found) if start <= m.start() < end]
        tags = [0 if i not in inside else 1 if i == inside[0] else 2 for i in range(len(found))]
        lines.append(([m[0] for m in found], tags, code))
    return lines


class Tagger:
    """Weights of a linear-chain conditional random field over three tags."""

    def __init__(self, weights: dict[str, list[float]], steps: list[list[float]]):
        self.weights, self.steps = weights, steps

    def tag(self, words: list[str], code: bool) -> list[int]:
        """The most likely tags (Viterbi); an inside never follows an outside."""
        best, back = None, []
        for found in features(words, code):
            rows = [w for f in found if (w := self.weights.get(f))]
            own = [sum(r[t] for r in rows) for t in range(3)]
            if best is None:
                best = [own[0], own[1], -1e9]
                continue
            choice = [max(range(3), key=lambda p, t=t: best[p] + self.steps[p][t]) for t in range(3)]
            best = [best[p] + self.steps[p][t] + own[t] for t, p in enumerate(choice)]
            back.append(choice)
        tags = [max(range(3), key=best.__getitem__)] if best else []
        for choice in reversed(back):
            tags.append(choice[tags[-1]])
        return tags[::-1]


@lru_cache(maxsize=1)
def trained_tagger(lines: int = 1000, rounds: int = 80, seed: int = 1) -> Tagger:
    """Fit the field to made-up lines by gradient steps on the likelihood of their tags."""
    data = made_up_lines(lines, seed)
    found = [features(words, code) for words, _, code in data]
    names = {f: i for i, f in enumerate(sorted({f for line in found for word in line for f in word}))}
    n, longest = len(data), max(len(t) for _, t, _ in data)
    x = np.zeros((n, longest, len(names)), dtype=np.float32)
    y = np.zeros((n, longest), dtype=int)
    there = np.zeros((n, longest), dtype=bool)
    for i, (line, (_, tags, _)) in enumerate(zip(found, data)):
        there[i, : len(tags)], y[i, : len(tags)] = True, tags
        for j, word in enumerate(line):
            x[i, j, [names[f] for f in word]] = 1
    w, steps = np.zeros((len(names), 3)), np.zeros((3, 3))
    forbidden = np.zeros((3, 3))
    forbidden[0, 2] = -1e9
    moments = [np.zeros_like(p) for p in (w, w, steps, steps)]
    flat, one = x.reshape(-1, len(names)), np.eye(3)
    together = lambda v, axis: np.log(np.exp(v - v.max(axis=axis, keepdims=True)).sum(axis=axis)) + v.max(axis=axis)
    for r in range(1, rounds + 1):
        own = (flat @ w.astype(np.float32)).reshape(n, longest, 3).astype(float) * there[..., None]
        own[:, 0, 2] = -1e9
        move = steps + forbidden
        ahead, behind = [own[:, 0]], [np.zeros((n, 3))]
        for j in range(1, longest):
            ahead.append(np.where(there[:, j, None], together(ahead[-1][:, :, None] + move, 1) + own[:, j], ahead[-1]))
        for j in range(longest - 1, 0, -1):
            behind.append(np.where(there[:, j, None], together((own[:, j] + behind[-1])[:, None, :] + move, 2), behind[-1]))
        behind = behind[::-1]
        total = together(ahead[-1], 1)[:, None]
        chance = np.stack([np.exp(a + b - total) for a, b in zip(ahead, behind)], axis=1) * there[..., None]
        grad_w = flat.T @ ((one[y] * there[..., None] - chance).reshape(-1, 3)).astype(np.float32) / n - 1e-4 * w
        grad_s = np.zeros((3, 3))
        for j in range(1, longest):
            both = np.exp(ahead[j - 1][:, :, None] + move + (own[:, j] + behind[j])[:, None, :] - total[..., None])
            real = one[y[:, j - 1]][:, :, None] * one[y[:, j]][:, None, :]
            grad_s += ((real - both) * there[:, j, None, None]).sum(axis=0) / n
        for k, (p, g) in enumerate(((w, grad_w), (steps, grad_s))):  # steps sized by the gradients' history
            m, v = moments[2 * k] * 0.9 + 0.1 * g, moments[2 * k + 1] * 0.99 + 0.01 * g * g
            moments[2 * k], moments[2 * k + 1] = m, v
            p += 0.15 * (m / (1 - 0.9**r)) / (np.sqrt(v / (1 - 0.99**r)) + 1e-8)
    return Tagger({f: w[i].tolist() for f, i in names.items()}, (steps + forbidden).tolist())


def known_secrets(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of what the fixed patterns find, in order."""
    spans = [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    spans += [(*m.span(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    spans += [(*m.span(), "hex") for m in HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def windows(text: str) -> list[tuple[int, int]]:
    """Stretches around unusual signs, from white space to white space; near ones are one."""
    out = []
    for m in UNUSUAL.finditer(text):
        if out and m.start() <= out[-1][1] - AFTER // 2:
            continue
        start, end = max(0, m.start() - BEFORE), m.end() + AFTER
        while start and not text[start - 1].isspace():
            start -= 1
        while end < len(text) and not text[end].isspace():
            end += 1
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], min(end, len(text)))
        else:
            out.append((start, min(end, len(text))))
    return out


def tagged_secrets(text: str, tagger: Tagger) -> list[tuple[int, int, str]]:
    found, code = [], None
    for start, end in windows(text):
        tokens = list(TOKEN.finditer(text, start, end))
        code = bool(CODE.search(text)) if code is None else code
        for m, tag in zip(tokens, tagger.tag([m[0] for m in tokens], code)):
            if tag == 1:
                found.append((*m.span(), "tagged"))
            elif tag == 2 and found:
                found[-1] = (found[-1][0], m.end(), "tagged")
    return found


def secret_spans(text: str, tagger: Tagger) -> list[tuple[int, int, str]]:
    """All spans in order; of tagged ones, what the patterns have left over."""
    known, added = known_secrets(text), []
    covered = []  # what the known ones cover, without overlaps
    for a, b, _ in known:
        if covered and a <= covered[-1][1]:
            covered[-1] = (covered[-1][0], max(b, covered[-1][1]))
        else:
            covered.append((a, b))
    at = 0  # both lists are in order, so each is walked once
    for start, end, kind in tagged_secrets(text, tagger):
        while at < len(covered) and covered[at][1] <= start:
            at += 1
        met = at
        while met < len(covered) and covered[met][0] < end:
            met += 1
        for a, b in covered[at:met] + [(end, end)]:
            rest = text[start:a]
            if rest.strip():
                added.append((start + len(rest) - len(rest.lstrip()), start + len(rest.rstrip()), kind))
            start = max(start, b)
    return sorted(known + added, key=lambda s: (s[0], KINDS.index(s[2])))


SPAN = StructType([StructField("start", IntegerType()), StructField("end", IntegerType()), StructField("kind", StringType())])


def find_secrets(docs: DataFrame, keep=("doc_id",), text: str = "text") -> DataFrame:
    """The ``keep`` columns and ``spans`` (start, end, kind; code points, end exclusive) of every row.

    Null and empty texts have no spans; repeated rows are searched each; an empty table gives
    an empty result.
    """
    tagger = trained_tagger()

    def search(value: str) -> tuple[list[dict]]:
        return ([{"start": a, "end": b, "kind": k} for a, b, k in secret_spans(value, tagger)],)

    return map_texts(docs, [StructField("spans", ArrayType(SPAN))], lambda: search, keep, text)


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``mark``; null texts stay null."""
    tagger = trained_tagger()

    def clean(value: str) -> tuple[str]:
        out, last = [], 0
        for start, end, _ in secret_spans(value, tagger):
            if start >= last:
                out += [value[last:start], mark]
            last = max(last, end)
        return ("".join([*out, value[last:]]),)

    others = [c for c in docs.columns if c != "text"]
    done = map_texts(docs.where("text is not null"), [StructField("text", StringType())], lambda: clean, others)
    return done.select(*docs.columns).union(docs.where("text is null"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: secrets by kind, a digest of those of known forms, and all spans."""
    spans = find_secrets(read_table(spark, folder, "documents"))
    listed = lambda rows: f"array_join(transform({rows}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    count = lambda kind: F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) as bigint)").alias(f"n_{kind}")
    return spans.select(
        "doc_id",
        *map(count, KINDS[:3]),
        F.sha2(F.expr(listed("filter(spans, s -> s.kind != 'tagged')")).cast("binary"), 256).alias("base_sha256"),
        F.expr(listed("spans")).alias("spans"),
        count("tagged"),
    )
