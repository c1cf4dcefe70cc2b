from shelfwright.cli import main
from shelfwright.llm import queries

main(modules=[queries])
