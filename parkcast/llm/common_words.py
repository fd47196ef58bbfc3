"""Stop words, which are frequent in prose but rare in menus, tables and keyword lists."""

# Articles, auxiliaries, conjunctions and prepositions.
_BY_LANGUAGE = {
    "en": "a an and are as at be by can for from had has have in is it not of on or that the there "
    "this to was were will with",
    "de": "auf das dem den der des die ein eine für hat ist mit nicht sich sind und von war zu",
    "fr": "au avec dans de des du en est et la le les par pas pour que qui sont sur un une",
    "es": "con de del el en es la las los no para por que se son su un una y",
}

COMMON_WORDS = sorted(
    {word for words in _BY_LANGUAGE.values() for word in words.split()}
)
