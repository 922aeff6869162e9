from oreflow.cli import main

main()
