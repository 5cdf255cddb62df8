"""Fingerprint texts by the content words that follow common words.

Common words such as articles are spread evenly over running text but are rare
in menus, tables and other boilerplate.  Each one anchors a signature: the word
itself and the next two content words.  A text's fingerprint is the set of its
signatures; two texts are as alike as the sets' Jaccard similarity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from questlog.llm.frames import let

# Common words that anchor a signature, in English, German, French and Spanish.
ANCHORS = """
a an and are as at be by for from in is it of on that the this to was with
auf das dem den der des die ein eine im ist mit nicht sich und von zu
dans des est et la le les pour que qui un une
como con de del el en es las los no para por se su una y
""".split()

LEAST_LIKENESS = 0.05


def signatures(text: Column, anchors: list[str] = ANCHORS) -> Column:
    """The distinct signatures in ``text``, sorted, as 32-bit hashes.

    Case and punctuation do not matter.  A text without any signature, such as
    one without common words, is one signature of its own: it is like its exact
    copies only.  Null is like the empty text.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")
    # An anchor is glued to the word after it, so that each array element is one content word.
    glued = F.regexp_replace(F.concat(F.lit(" "), words), f"(?<= )({'|'.join(dict.fromkeys(anchors))}) ", "$1+")
    spots = F.filter(F.split(F.trim(glued), " "), lambda word: word != "")
    chain = lambda word, after: F.when(
        F.contains(word, F.lit("+")) & after.isNotNull(),
        F.hash(F.substring_index(word, "+", -2), F.substring_index(after, "+", -1)),
    )
    chains = let(spots, lambda x: F.zip_with(x, F.slice(x, 2, F.greatest(F.size(x), F.lit(1))), chain))
    found = F.array_sort(F.array_distinct(F.array_compact(chains)))
    return let(found, lambda x: F.when(F.size(x) > 0, x).otherwise(F.array(F.hash(text))))


def fingerprint(found: Column) -> Column:
    """A set of signatures as text: eight hexadecimal digits for each, in order."""
    return F.array_join(F.transform(found, lambda x: F.lpad(F.hex(x.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def length_class(found: Column, least: float = LEAST_LIKENESS) -> Column:
    """Partition of a set by its length; sets as alike as ``least`` lie in the same or in neighbouring ones."""
    return F.floor(F.log(F.size(found)) / F.log(F.lit(1 / least)) + 1e-9)


def likeness(a: Column, b: Column, least: float = LEAST_LIKENESS) -> Column:
    """Jaccard similarity of two sets of signatures, 0 where their lengths alone keep it below ``least``."""
    shared = F.size(F.array_intersect(a, b))
    apart = F.abs(length_class(a, least) - length_class(b, least)) > 1
    shorter, longer = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    return F.when(apart | (shorter < longer * least), 0.0).otherwise(shared / (F.size(a) + F.size(b) - shared))

