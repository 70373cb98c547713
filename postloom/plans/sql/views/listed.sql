SELECT DISTINCT word FROM lexicon WHERE word <> ''
