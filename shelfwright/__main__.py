from shelfwright.cli import main

main()
