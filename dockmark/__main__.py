from dockmark.cli import main

main()
