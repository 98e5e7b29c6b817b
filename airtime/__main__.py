from airtime.cli import main

main()
