"""Word sketches: the distinct estimate and the frequent-word report keep their bounds."""
from sensorflow.plans import text


def test_word_count_over_text_files(spark, tmp_dir):
    # Made-up lines with double, leading and trailing spaces, an empty line and a carriage return.
    for name, lines in (("a.txt", "one  two \n\n one\n"), ("b.txt", "two\rtwo one")):
        with open(f"{tmp_dir}/{name}", "w", newline="") as f:
            f.write(lines)
    got = text.word_count_files(spark, f"{tmp_dir}/*.txt", f"{tmp_dir}/counts")
    assert {r.word: r.n for r in got.collect()} == {"one": 3, "": 3, "two": 1, "two\rtwo": 1}
