from tradelake.cli import run

run()
