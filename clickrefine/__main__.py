from clickrefine.cli import main

main()
