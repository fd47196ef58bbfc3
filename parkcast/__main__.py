from parkcast.cli import main

main()
