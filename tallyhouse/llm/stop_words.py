"""Multilingual stop words, which are frequent in prose but rare in lists, menus and spam."""

_STOP_WORDS_BY_LANGUAGE = {
    "en": "the of and to in a is that it for on was as with be by are this at from have",
    "de": "der die und den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "fr": "de la le et les des en un du une que est pour qui dans par pas au sur avec",
    "es": "de la que el en y los del se las por un para con no una su al lo es",
    "it": "di che il la non per una sono della gli",
    "pt": "de que do da em um para com não uma os",
    "nl": "de het een van en dat te op niet zijn",
}

STOP_WORDS = frozenset(
    word for words in _STOP_WORDS_BY_LANGUAGE.values() for word in words.split()
)
