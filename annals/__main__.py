from annals.cli import main

main()
