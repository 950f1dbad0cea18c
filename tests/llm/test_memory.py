"""Workers do not hold on to memory that Arrow has freed."""

import subprocess
import sys

WORK = """
import re
import pyarrow as pa
import pyarrow.compute as pc
from coinledger.llm.memory import released

def held(parts):
    for _ in parts:
        pc.split_pattern(pa.array(["ab cd ef " * 200] * 5000), " ").flatten().dictionary_encode()
    with open("/proc/self/smaps_rollup") as file:
        return int(re.search(r"Anonymous:\\\\s+(\\\\d+)", file.read()).group(1)) // 1024

print(held(range(8)), held(released(range(8))))
""".replace("\\\\", "\\")


def test_freed_memory_goes_back_to_the_system():
    before, after = map(int, subprocess.run([sys.executable, "-c", WORK], capture_output=True, text=True, check=True).stdout.split())
    assert after < before - 20
