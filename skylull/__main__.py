from skylull.cli import main

main()
