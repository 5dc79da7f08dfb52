"""The command line runs scale, sample and knn through stored outputs."""

from __future__ import annotations

import pytest

from cardknn.__main__ import main, parse
from cardknn.plans.evaluation import fraud_knn_evaluation
from cardknn.sources.csv_lines import accepted_lines
from cardknn.sources.labeled_text import write_label_first
from cardknn.sources.storage import read_published
from cardknn.sources.tables import read_table
from tests.conftest import data_dir


def test_commands_chain_to_the_flagship(spark, tmp_path, capsys):
    folder, out = data_dir("sf0.001"), str(tmp_path / "run")
    assert main(["normalize", folder, out]) == 0
    assert main(["sample", folder, out]) == 0
    assert main(["KNN ", folder, out, "3"]) == 0
    printed = capsys.readouterr().out.splitlines()
    assert [line.split(":")[0] for line in printed] == ["Accuracy", "Precision", "Recall", "F-measure"]
    ours = read_published(spark, f"{out}/metrics").collect()[0]
    flagship = fraud_knn_evaluation(spark, folder).collect()[0]
    assert ours == flagship


def test_text_files_through_all_commands(spark, tmp_path):
    """CSV files are scaled and split, handed over as text and classified."""
    landing, out, text = (str(tmp_path / name) for name in ("landing", "run", "text"))
    lines = read_table(spark, data_dir("sf0.01"), "txn_csv_lines")
    lines.select("line").coalesce(1).write.option("lineSep", "\n").text(landing)
    for part in (tmp_path / "landing").glob("part-*"):
        part.rename(part.with_suffix(".csv"))
    assert main(["scale", landing, out, "--text"]) == 0
    assert read_published(spark, f"{out}/scaled").count() == accepted_lines(lines).count()
    assert main(["sample", "-", out]) == 0
    split = read_published(spark, f"{out}/split")
    for side in ("train", "test"):
        write_label_first(split.where(split.split == side), f"{text}/stratified_{side}", 29)
    assert main(["knn", text, str(tmp_path / "again"), "3", "--text"]) == 0
    metrics = read_published(spark, str(tmp_path / "again/metrics")).first()
    assert metrics.tp + metrics.fp + metrics.fn + metrics.tn == split.where("split = 'test'").count() > 0


@pytest.mark.parametrize(
    "argv",
    [["fit", "d", "o"], ["sample", "d", "o", "1.5"], ["knn", "d", "o", "0"], ["scale", "d", "o", "3"]],
)
def test_bad_requests_are_rejected(argv):
    with pytest.raises(SystemExit):
        parse(argv)
