from matchform.cli import main

main()
