from tabscout.cli import main

main()
