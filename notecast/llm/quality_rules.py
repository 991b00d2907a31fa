"""Line-first cleaning of documents.

Each line is judged alone: lines of navigation, boilerplate or little but
symbols go, and short ones that do not end like a sentence. A document is kept if most of its words survive and its own
statistics show enough words and little repetition.
"""

from __future__ import annotations

import re
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from notecast.llm.batches import with_results

SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED = 0.5
# A document that loses more than this share of its words to line rules is dropped.
MAX_LOST = 0.5

# A line this full of symbols, or of separators between short entries, is no prose.
MAX_SYMBOL_SHARE = 0.1
MENU_SEPARATORS = re.compile(rb" (?:[|>/]|\xc2\xbb|\xe2\x80\xba|\xc2\xb7|\xe2\x80\xa2) ")
MENU_ENTRY_WORDS = 3
# Shouted lines repeat marks after most words.
SHOUTS = re.compile(rb"[!?]{2,}")
# Notices that pages repeat, in the languages of the corpus; such a line goes only if it is
# short, since prose may mention them.
NOTICES = {
    "en": ["all rights reserved", "cookie policy", "privacy policy", "terms of use", "terms of service",
           "enable javascript", "sign in", "log in", "subscribe to", "click here", "read more", "share this",
           "licensed under", "released under"],
    "fr": ["tous droits réservés", "politique de confidentialité", "politique de cookies", "mentions légales",
           "conditions d'utilisation", "activer javascript", "se connecter", "abonnez-vous", "cliquez ici",
           "lire la suite", "partager cet article", "sous licence"],
    "de": ["alle rechte vorbehalten", "datenschutzerklärung", "cookie-richtlinie", "impressum",
           "nutzungsbedingungen", "javascript aktivieren", "jetzt anmelden", "newsletter abonnieren",
           "hier klicken", "weiterlesen", "artikel teilen", "lizenziert unter"],
    "es": ["todos los derechos reservados", "política de privacidad", "política de cookies", "aviso legal",
           "condiciones de uso", "active javascript", "iniciar sesión", "suscríbete", "haga clic aquí",
           "leer más", "compartir este artículo", "bajo licencia"],
}
# Whole words in any case. Texts are compared as UTF-8, so letters beyond ASCII get both of their forms.
BOILERPLATE = re.compile(rb"(?i)\b(?:" + b"|".join(
    b"".join(re.escape(c.encode()) if c.isascii() else b"(?:%b|%b)" % (c.encode(), c.upper().encode()) for c in notice)
    for notices in NOTICES.values() for notice in notices) + rb")")
BOILERPLATE_WORDS = 15
# So few words without the end of a sentence are an entry of a menu or a list; with an
# ellipsis at the end, a short line is the start of a text that stands elsewhere.
FRAGMENT_WORDS = 3
SENTENCE_END = re.compile(rb"(?:[.!?:;]|\xe2\x80\xa6|\xe3\x80\x82|\xef\xbc\x81|\xef\xbc\x9f)[\"')\]\xc2\xbb\xe2\x80\x9c\x9d\x99]*\s*\Z")
TEASER = re.compile(rb"(?:\.\.\.|\xe2\x80\xa6)\s*\Z")


def keep_line(line: bytes, words: int) -> bool:
    """The verdict on one line that has ``words`` words."""
    size = len(line)
    if size - len(line.translate(None, SYMBOLS)) > MAX_SYMBOL_SHARE * size:
        return False
    if len(MENU_SEPARATORS.findall(line)) * MENU_ENTRY_WORDS >= words > 1:
        return False
    if 2 * len(SHOUTS.findall(line)) >= words:
        return False
    if words <= FRAGMENT_WORDS and not SENTENCE_END.search(line[-16:]):
        return False
    return not (words <= BOILERPLATE_WORDS and (TEASER.search(line[-16:]) or BOILERPLATE.search(line)))


def repeated_words(words: np.ndarray) -> int:
    """How many words lie in a three-word window that the text holds twice or more.

    ``words`` holds a number below 2**32 for each word, equal for equal words.
    """
    if len(words) < 4:
        return 0
    words = words.astype(np.int64)
    _, pairs = np.unique(words[:-2] << 32 | words[1:-1], return_inverse=True)
    _, windows, count = np.unique(pairs << 32 | words[2:], return_inverse=True, return_counts=True)
    often, covered = count[windows] > 1, np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift:len(often) + shift] |= often
    return int(covered.sum())


def judge_text(text: str) -> tuple[int, int, int, int, int, bool, bool, str]:
    """(words, their characters, symbols, repeated lines, repeated words, base failed, kept, cleaned text)."""
    data = text.encode("utf-8", "surrogatepass")
    spaces = len(data) - len(data.translate(None, SPACE))
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    numbers, codes = {}, array("I")
    seen, again, kept_words, lines = set(), 0, 0, []
    for line in data.split(b"\n"):
        words = line.split()
        n = len(words)
        if n:
            codes.extend([numbers.setdefault(word, len(numbers)) for word in words])
            again += line in seen
            seen.add(line)
            if not keep_line(line, n):
                continue
            kept_words += n
        lines.append(line)
    total, repeated = len(codes), repeated_words(np.frombuffer(codes, np.uint32))
    failed = total < MIN_WORDS or repeated > MAX_REPEATED * total
    kept = not failed and kept_words >= (1 - MAX_LOST) * total
    return (total, len(text) - spaces, symbols, again, repeated, failed, kept,
            b"\n".join(lines).decode("utf-8", "surrogatepass"))


def clean_documents(docs: DataFrame) -> DataFrame:
    """Statistics, verdict and ``clean_text`` (the lines that survive) for every row of ``docs``.

    Words are runs of characters other than ASCII white space. A null text
    counts as empty and fails. Repeated rows are judged alike. Only ``doc_id``
    and ``text`` are read.
    """
    kinds = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.string()]

    def judge(batch: pa.RecordBatch) -> list[pa.Array]:
        columns = zip(*(judge_text(text or "") for text in batch.column("text").to_pylist()))
        return [pa.array(column, kind) for column, kind in zip(columns, kinds)]

    return with_results(docs, judge, "n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                                     "n_repeat_words long, base_failed boolean, kept boolean, clean_text string")
