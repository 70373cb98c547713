from postloom.cli import main

main()
