import re
from pathlib import Path


def test_readme_examples_run(spark, small):
    readme = (Path(__file__).parent.parent / "README.md").read_text()
    namespace = {"spark": spark, "source": small}
    for example in re.findall(r"```python\n(.*?)```", readme, re.DOTALL):
        exec(example, namespace)
    assert namespace["winner"].family == "boosted"
    assert namespace["priced"].filter("prediction IS NULL").isEmpty()
