import re
from pathlib import Path

from forecourt import cli, llm
from forecourt.llm import jobs


def test_readme_example_runs(spark, small, tmp_path):
    [example] = re.findall(
        r"```python\n(.*?)```",
        (Path(llm.__file__).parent / "README.md").read_text(),
        re.DOTALL,
    )
    namespace = {"spark": spark, "source": small, "output": tmp_path}
    exec(example, namespace)
    assert sum(len(row.ids) for row in namespace["first_sequence"].collect()) == 2048


def test_cli_lists_jobs(capsys):
    cli.main(["list"], cli.get_module_jobs(jobs))
    assert {line.split()[0] for line in capsys.readouterr().out.splitlines()} >= {
        "source_mix",
        "unrepeated_lines",
    }
