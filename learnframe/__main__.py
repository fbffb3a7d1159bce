from learnframe.cli import main

main()
