from wattsite.cli import main

main()
