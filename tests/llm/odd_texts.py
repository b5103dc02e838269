"""Texts made up for the tests of the corpus operators."""

WORDS = [f"w{i}x{i * i % 97}" for i in range(400)]
LONG = " ".join(WORDS)
TEXTS = [None, "", " \n\t ", "a", "one two\nthree\n\nfour five six", "SHOUTED $$$ WORDS", LONG, LONG, LONG.replace("w7x", "Été "),
         "line one\nline two\nline one", "is is is is " * 40, "é" * 500, "a\n" * 300, LONG + "\n" + LONG.upper(), "", None]
